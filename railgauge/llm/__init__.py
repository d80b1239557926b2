"""Corpus preprocessing for language-model training: cleaning, deduplication and tokenisation.

The operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
documented otherwise, each operator

* returns one row per input row, so duplicates are preserved and empty input gives empty output;
* treats null text as an empty string and never truncates its input text;
* passes other columns through, overwriting only those with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
