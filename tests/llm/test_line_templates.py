import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from railgauge.llm import joins, queries
from railgauge.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    recurring_templates,
)
from tests.compare import records
from tests.llm.corpus import documents, random_sentence, with_clashing_columns, words


def reference_template_results(rows, tree):
    def mask_values(tokens):
        return ["<#>" if re.search("[0-9@]|://", token) else token for token in tokens]

    token_keys_by_line = {}
    doc_ids_by_literal = defaultdict(set)
    for doc_id, text in rows:
        for line_no, line in enumerate(text.split("\n")):
            if tokens := words(line):
                leaf = (len(tokens), *mask_values(tokens[: tree.depth]))
                is_table = mask_values(tokens).count(
                    "<#>"
                ) > tree.max_value_share * len(tokens)
                normalized = tokens if is_table else mask_values(tokens)
                token_keys_by_line[doc_id, line_no] = [
                    (leaf, *x) for x in enumerate(normalized)
                ]
                if len(tokens) >= tree.long_tokens:
                    doc_ids_by_literal[tuple(tokens)].add(doc_id)
    counts = Counter(key for line in token_keys_by_line.values() for key in line)
    templates = {}
    doc_ids_by_template = defaultdict(set)
    for (doc_id, line_no), line in token_keys_by_line.items():
        ranked = enumerate(sorted((counts[key] for key in line), reverse=True), 1)
        support = next(
            count for rank, count in ranked if rank / len(line) >= tree.similarity
        )
        if support >= tree.min_documents:
            threshold = max(tree.min_documents - 1, tree.constant_share * support)
            template = tuple(
                key[2] if counts[key] > threshold else None for key in line
            )
            templates[doc_id, line_no] = template
            doc_ids_by_template[template].add(doc_id)
    for doc_id, text in rows:
        id_sets = [
            doc_ids_by_template[templates.get((doc_id, n))]
            for n in range(text.count("\n") + 1)
        ]
        id_sets = [
            (
                ids
                if len(ids) >= tree.min_documents
                else doc_ids_by_literal[tuple(words(line))]
            )
            for ids, line in zip(id_sets, text.split("\n"), strict=True)
        ]
        keep_mask = [min(ids, default=doc_id) == doc_id for ids in id_sets]
        yield doc_id, "\n".join(
            line for n, line in enumerate(text.split("\n")) if keep_mask[n]
        )


@pytest.fixture(scope="module")
def posts(spark):
    """Synthetic forum posts."""
    names = ["Ann", "Bo", "Cy", "Di", "Ed"]
    bodies = [f"It was {name} who {name}ed twice." for name in names]
    rows = [
        (
            doc_id,
            f"Posted by {name} on 2024-03-0{doc_id}\n\n{bodies[doc_id]}\n{doc_id} 1{doc_id} 7",
        )
        for doc_id, name in enumerate(names)
    ]
    return documents(spark, rows)


def test_templates_mask_names_and_dates_and_skip_prose_and_tables(posts):
    assert records(recurring_templates(posts)) == [("Posted by <*> on <#>", 5, 0)]


def make_bylines(count):
    """Generate synthetic bylines by sampling from 1,000 first names and 1,000 last names."""
    rng = random.Random(22)
    names = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    return [
        f"Posted by F{rng.choice(names)} L{rng.choice(names)} in the general forum on 3/{n % 28}"
        for n in range(count)
    ]


@pytest.mark.parametrize("count", [500, 20_000])
def test_removes_template_with_two_wildcards_regardless_of_corpus_size(spark, count):
    cleaned = drop_recurring_lines(documents(spark, enumerate(make_bylines(count))))
    assert records(cleaned.filter("clean_text != ''"), "doc_id") == [(0,)]


def test_detects_rare_templates_and_duplicates_in_same_leaf_as_frequent_template(spark):
    rare_lines = [f"Posted by {name} as a guest of our own desk" for name in "ABCDE"]
    duplicate_lines = ["Posted by mail and lost for good along the way"] * 5
    docs = documents(
        spark, enumerate(rare_lines + duplicate_lines + make_bylines(5000))
    )
    assert records(recurring_templates(docs)) == [
        ("Posted by <*> <*> in the general forum on <#>", 5000, 10),
        ("Posted by <*> as a guest of our own desk", 5, 0),
        (duplicate_lines[0], 5, 5),
    ]


def test_first_document_keeps_template_unless_keep_first_is_false(posts):
    dropped = records(drop_recurring_lines(posts), "doc_id", "dropped_lines")
    assert dropped == [(0, []), (1, [0]), (2, [0]), (3, [0]), (4, [0])]
    cleaned = records(
        drop_recurring_lines(posts, keep_first=False), "doc_id", "clean_text"
    )
    assert cleaned[0] == (0, "\nIt was Ann who Anned twice.\n0 10 7")


def test_document_frequency_ignores_in_document_repeats_and_duplicate_rows(
    spark, posts
):
    docs = documents(spark, [(7, "same line\n" * 9)] * 6).union(
        posts.filter("doc_id > 0")
    )
    assert drop_recurring_lines(docs).filter("clean_text != text").isEmpty()


def test_only_long_identical_lines_are_deduplicated_across_two_documents(spark):
    rng = random.Random(23)
    long, short, dated, unshared = (
        random_sentence(rng, length) for length in (60, 12, 30, 40)
    )
    text = f"{long}\n{short}\n{dated} 2023"
    rows = [
        (1, text),
        (2, f"{short}\n{long}\n{dated} 2024\n{unshared}\n{unshared}"),
        (3, text),
    ]
    for spare_copies, dropped in ((False, [0, 2]), (True, [])):
        result = drop_recurring_lines(documents(spark, rows), spare_copies=spare_copies)
        assert records(result, "doc_id", "dropped_lines") == [
            (1, []),
            (2, [1]),
            (3, dropped),
        ]


def test_cleans_each_row_with_nulls_and_duplicate_ids(spark):
    rows = [
        (None, "ad\nx"),
        (2, "y\nad"),
        (2, "y\nad"),
        (3, " ad\r"),
        (3, "z"),
        (4, None),
        (5, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = drop_recurring_lines(docs, TemplateTree(min_documents=3))
    expected = [
        (None, "x"),
        (2, "y\nad"),
        (2, "y\nad"),
        (3, ""),
        (3, "z"),
        (4, None),
        (5, ""),
    ]
    assert (
        records(result.filter("finding = 'mine'"), "doc_id", "clean_text") == expected
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_matches_reference_on_random_corpus(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(16)

    def random_line():
        return random_sentence(rng, rng.randrange(6), 6) + rng.choice(
            ["", "", f" {rng.randrange(99)}"]
        )

    rows = [
        (doc_id, "\n".join(random_line() for _ in range(6))) for doc_id in range(150)
    ]
    tree = TemplateTree(min_documents=3)
    result = records(
        drop_recurring_lines(documents(spark, rows), tree), "doc_id", "clean_text"
    )
    assert result == list(reference_template_results(rows, tree)) != rows


def test_matches_reference_on_sample_corpus(spark, medium_data):
    rows = records(
        queries.read_table(spark, medium_data, "documents"), "doc_id", "text"
    )
    result = records(
        queries.boilerplate_free_texts(spark, medium_data), "doc_id", "text"
    )
    assert result == list(reference_template_results(rows, TemplateTree())) != rows
