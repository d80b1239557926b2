import random
from collections import Counter

import pytest

from railgauge.llm import queries
from railgauge.llm.quality import LineRules, clean_lines, with_text_statistics
from tests.compare import evaluate, records
from tests.llm.corpus import documents, random_sentence, with_clashing_columns, words

# Synthetic web page lines, mapped to the rule each should fail (None if it passes).
LINES = {
    "The train left on time.": None,
    "“Was it late?”": None,
    "列车准点出发。": None,
    "It rained all day, and the line was closed until the evening. See also": None,
    "Closed at noon.\r": None,
    "": None,
    " \t": None,
    "The privacy policy was debated. " + "Many people had a view on it. " * 7: None,
    "Home | News | Sport | Weather": "navigation",
    "» Read more": "navigation",
    "© 2024 Example. All rights reserved.": "boilerplate",
    "Buy cheap tickets now": "punctuation",
    "Yes. and then a long run of words that never comes to an end": "punctuation",
    "version 2.0": "punctuation",
    "WIN!! BIG!! NOW!!": "punctuation",
    "free$$$ cash### today.": "punctuation",
}


def test_line_rules_report_expected_failure(spark):
    assert evaluate(spark, LineRules().failure, LINES) == list(LINES.values())


def test_empty_phrase_lists_match_nothing(spark):
    rules = LineRules(captions=(), phrases=())
    assert evaluate(spark, rules.failure, ["Home.", "All rights reserved."]) == [
        None,
        None,
    ]


def test_rejects_document_when_removed_fraction_exceeds_threshold(spark):
    sentence = "w" * 69 + "."
    texts = [f"{sentence}\n{'x' * 30}", f"{'x' * 31}\n{sentence}", "Menu", "", None]
    cleaned = (
        clean_lines(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.kept for row in cleaned] == [True, False, False, False, False]
    assert [row.clean_text for row in cleaned] == [sentence, sentence, "", "", ""]
    assert [row.lost_share for row in cleaned] == pytest.approx(
        [0.3, 31 / 101, 1, 0, 0]
    )
    assert [tuple(line) for line in cleaned[0].removed_lines] == [(1, "punctuation")]


def test_text_statistics_match_reference(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "é😀", "#<", " ", " ", " ", "\n", "\t", "\u00a0"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)
    ] + [None]

    def compute_stats(text):
        tokens = words(text)
        trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
        counts = Counter(trigrams)
        covered = {
            i + n
            for i, ngram in enumerate(trigrams)
            if counts[ngram] > 1
            for n in range(3)
        }
        lines = [line for line in (text or "").split("\n") if words(line)]
        n_symbols = sum(char in "#*$%&|<>" for char in text or "")
        return (
            len(tokens),
            len("".join(tokens)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(covered),
        )

    result = with_text_statistics(documents(spark, enumerate(texts))).drop("text")
    assert records(result) == [
        (doc_id, *compute_stats(text)) for doc_id, text in enumerate(texts)
    ]


def test_preserves_other_columns_and_filters_large_document_efficiently(spark):
    docs = with_clashing_columns(
        documents(spark, [(1, random_sentence(random.Random(3), 200_000))])
    )
    row = (
        clean_lines(with_text_statistics(docs))
        .where("kept AND n_repeat_words > 0")
        .first()
    )
    assert (row.n_words, row.words, row.windows, row.lines) == (
        200_000,
        "mine",
        "mine",
        "mine",
    )


def test_kept_flag_agrees_with_quality_labels(spark, medium_data):
    labels = queries.read_table(spark, medium_data, "labels")
    scored = (
        queries.line_quality(spark, medium_data)
        .where("n_words >= 50")
        .join(labels, "doc_id")
    )
    keep_rate = scored.toPandas().groupby("quality").kept.mean()
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.05
