"""Line-level quality filtering: drop non-prose lines, then flag documents by the fraction removed.

All rules are column expressions, so cleaning runs during the scan and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.functions.lambdas import compute_once
from railgauge.llm.documents import WORD_PATTERN, text_or_empty, extract_words
from railgauge.operators.rows import unique_column_name, with_column_evaluated_once

# Link text that appears on its own line in menus and pagination controls.
NAVIGATION_CAPTIONS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SYMBOL_RUN_PATTERN = r"[#*$%&|<>!?]{2,}"
_MENU_SEPARATOR_PATTERN = r" [|>»›•·/](?= |$)"
# Matches reversed text: closing quotes or brackets at the end of a word, then terminal punctuation.
_REVERSED_SENTENCE_END_PATTERN = r"""(?<!\S)["')\]»“”’]*+[.!?…؟।]|[。！？]"""
_REPEAT_WINDOW = 3
_START_BITS = 31


@dataclass(frozen=True)
class LineRules:
    """Rules for removing lines, and the maximum fraction of a document that may be removed.

    A line fails `navigation` if it matches one of `captions`, or has two or more menu separators
    and at most `menu_item_chars` characters per separator. It fails `boilerplate` if it contains
    one of `phrases` and has at most `notice_chars` characters (longer lines are treated as prose on
    the topic). It fails `punctuation` if more than `max_unfinished_share` of it follows its last
    complete sentence, or if it has two or more symbol runs such as `!!` or `###` and at least one
    per `clutter_chars` characters.
    """

    captions: tuple[str, ...] = NAVIGATION_CAPTIONS
    menu_item_chars: int = 30
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    notice_chars: int = 200
    max_unfinished_share: float = 0.5
    clutter_chars: int = 40
    max_lost_share: float = 0.3

    def failure(self, line: Column) -> Column:
        """Return the name of the first rule the line fails, or null. Blank lines always pass."""
        return (
            F.when(~line.rlike(WORD_PATTERN), F.lit(None))
            .when(self._is_navigation(line), "navigation")
            .when(self._is_boilerplate(line), "boilerplate")
            .when(self._is_badly_punctuated(line), "punctuation")
        )

    def _is_navigation(self, line: Column) -> Column:
        is_caption = line.rlike(
            rf"(?iU)^\W*+{_build_phrase_pattern(self.captions)}\W*+$"
        )
        return is_caption | _is_dense(
            line, _MENU_SEPARATOR_PATTERN, self.menu_item_chars
        )

    def _is_boilerplate(self, line: Column) -> Column:
        return (F.length(line) <= self.notice_chars) & line.rlike(
            f"(?iu){_build_phrase_pattern(self.phrases)}"
        )

    def _is_badly_punctuated(self, line: Column) -> Column:
        trailing_chars = (
            F.regexp_instr(
                F.reverse(F.rtrim(line)), F.lit(_REVERSED_SENTENCE_END_PATTERN)
            )
            - 1
        )
        is_complete = trailing_chars.between(
            0, self.max_unfinished_share * F.length(F.trim(line))
        )
        return ~is_complete | _is_dense(line, _SYMBOL_RUN_PATTERN, self.clutter_chars)


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Apply the line rules, adding `clean_text`, `removed_lines`, `lost_share` and `kept`.

    `removed_lines` lists the zero-based `line_no` and failed `rule` of each removed line.
    `lost_share` is the fraction of characters removed, excluding newlines. `kept` is true if at
    least one word remains and `lost_share` is at most `rules.max_lost_share`, so it is false for
    null, empty or blank text. Only `text` is read; other nulls and duplicate rows have no effect.
    """
    lines_col = unique_column_name(docs, "lines")
    labeled_lines = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line, line_no: F.struct(
            line_no.alias("line_no"),
            rules.failure(line).alias("rule"),
            line.alias("line"),
        ),
    )
    passed = F.filter(lines_col, lambda line: line["rule"].isNull())
    failed = F.filter(lines_col, lambda line: line["rule"].isNotNull())
    clean_text = F.array_join(passed["line"], "\n")
    lost_share = F.coalesce(
        F.try_divide(_count_characters(failed), _count_characters(F.col(lines_col))),
        F.lit(0.0),
    )
    output_columns = {
        "clean_text": clean_text,
        "removed_lines": F.transform(failed, lambda line: line.dropFields("line")),
        "lost_share": lost_share,
        "kept": clean_text.rlike(WORD_PATTERN) & (lost_share <= rules.max_lost_share),
    }
    return (
        with_column_evaluated_once(docs, lines_col, labeled_lines)
        .withColumns(output_columns)
        .drop(lines_col)
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics for the raw text. All counts are 0 for null or empty text.

    * `n_words` and `word_chars`: the number of words and their total length in code points;
    * `n_symbols`: occurrences of the characters `#*$%&|<>`;
    * `n_dup_lines`: lines that contain a word and duplicate an earlier line;
    * `n_repeat_words`: words covered by a trigram that occurs more than once.
    """
    words_col = unique_column_name(docs, "words")
    tokenized = with_column_evaluated_once(
        docs, words_col, extract_words(text_or_empty())
    )
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.concat_ws("", words_col)),
        "n_symbols": F.regexp_count(text_or_empty(), F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_ngrams(F.col(words_col)),
    }
    long_counts = {name: count.cast("long") for name, count in counts.items()}
    return tokenized.withColumns(long_counts).drop(words_col)


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to take O(n log n) rather than O(n^2).

    Integers sort much faster than strings, so each n-gram is first encoded with its hash in the
    high bits and its start offset in the low bits. Only duplicate hashes are compared as strings.
    """
    offsets = range(_REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in offsets]

    def encode_key(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _START_BITS) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    num_ngrams = F.greatest(F.size(words) - (_REPEAT_WINDOW - 1), F.lit(0))
    keys = F.transform(F.slice(words, 1, num_ngrams), encode_key)
    candidates = _filter_duplicate_prefixes(
        keys, lambda key: F.shiftright(key, _START_BITS)
    )
    repeats = _filter_duplicate_prefixes(
        F.transform(candidates, decode_key), lambda ngram: ngram["phrase"]
    )
    positions = F.transform(
        repeats["start"], lambda start: F.array(*(start + n for n in offsets))
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicate_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Keep values that share a prefix with another value. The prefix must lead the sort order."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate_prefix(value: Column, i: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(F.get(sorted_values, i + offset)) for offset in (-1, 1)
            )
            return (get_prefix(value) == prev_prefix) | (
                get_prefix(value) == next_prefix
            )

        return F.filter(sorted_values, has_duplicate_prefix)

    return compute_once(F.sort_array(values), filter_sorted)


def _is_dense(line: Column, pattern: str, chars_per_match: int) -> Column:
    return F.regexp_count(line, F.lit(pattern)) >= F.greatest(
        F.length(line) / chars_per_match, F.lit(2)
    )


def _count_characters(lines: Column) -> Column:
    return F.length(F.concat_ws("", lines["line"]))


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"
