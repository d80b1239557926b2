"""Remove boilerplate lines that recur across documents, even when a date or name varies.

Lines are parsed like log messages, using a fixed-depth tree (He et al., ICWS 2017): the token count
and leading tokens determine the leaf. A log parser would then merge each leaf's lines sequentially.
Here a token is a variable field if it is rare at its position in the leaf, in absolute terms or
relative to the rest of its line. This is order-independent and needs only counts, so a leaf of any
size is distributed across all tasks. Everything runs in the JVM.

Leaves, lines and templates are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.functions.lambdas import compute_once
from railgauge.llm.documents import (
    attach_findings,
    document_key,
    earliest_document,
    text_or_empty,
    extract_words,
)
from railgauge.llm.joins import lookup
from railgauge.operators.rows import with_column_evaluated_once
from railgauge.storage.scratch import materialize

# Template placeholders: VALUE for numbers, emails and URLs, WILDCARD for other variable fields.
VALUE, WILDCARD = "<#>", "<*>"
_VARIABLE_PATTERN = r"[0-9@]|://"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for parsing lines and classifying templates as boilerplate.

    A leaf groups lines with the same token count and the same first `depth` tokens. Tokens
    containing a digit, `@` or `://` are masked with one placeholder, unless they make up more than
    `max_value_share` of the line, as in a table row.

    A token's count is the number of lines in the leaf with that token at that position. A line's
    support is the highest count reached by a `similarity` fraction of its tokens, and must be at
    least `min_documents` for the line to get a template. A token is constant if its count also
    meets that threshold and exceeds `constant_share` of the support. This keeps names variable
    however large the leaf grows, and avoids comparing a rare template to a common one in its leaf.

    A template is recurring if it appears in at least `min_documents` documents. Lines of
    `long_tokens` or more are unlikely to repeat by chance, so an exact token match in two
    documents is enough for them.
    """

    depth: int = 2
    max_value_share: float = 0.6
    similarity: float = 0.7
    min_documents: int = 5
    constant_share: float = 0.5
    long_tokens: int = 13


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = True,
    spare_copies: bool = False,
) -> DataFrame:
    """Add `clean_text` with recurring lines removed, and `dropped_lines` with their line numbers.

    Lines are split on newlines and numbered from 0. With `keep_first`, the document with the lowest
    id keeps its lines for a template, so every template remains in the corpus; null ids sort last
    and the text hash breaks ties. Blank lines and null text are preserved. Rows with the same id
    and text count as one document and get the same result.

    With `spare_copies`, exact duplicates of the first document with a long line also count as
    first. This keeps them intact for later deduplication, which would miss them once modified.
    """
    lines = find_recurring_lines(docs, tree, spare_copies)
    lines_to_drop = lines.filter("NOT is_first") if keep_first else lines
    line_numbers = F.sort_array(F.collect_set("line_no")).alias("numbers")
    joined_df, finding_col = attach_findings(
        docs, lines_to_drop.groupBy("document").agg(line_numbers)
    )
    dropped_lines = F.col(finding_col)["numbers"]
    output_columns = {
        "clean_text": F.when(dropped_lines.isNull(), F.col("text")).otherwise(
            _remove_lines(F.col("text"), dropped_lines)
        ),
        "dropped_lines": F.coalesce(dropped_lines, F.array()),
    }
    return joined_df.withColumns(output_columns).drop(finding_col)


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), spare_copies: bool = False
) -> DataFrame:
    """Return the `document` key, `line_no`, `template_id` and `is_first` of each boilerplate line.

    A repeated long line with no recurring template is treated as its own template.
    """
    signatures = _compute_line_signatures(docs, tree)
    lines, _ = _parse_lines(docs, signatures, tree)
    recurring = materialize(
        _find_recurring_templates(lines, tree.min_documents), "recurring-templates"
    )
    matches = lookup(lines, recurring, "template_id", "document")
    matches = matches.selectExpr(
        "document", "line_no", "template_id", "document = first AS is_first"
    )
    matches = materialize(matches, "template-lines")
    repeated = _find_repeated_long_lines(signatures, spare_copies)
    return matches.unionByName(
        repeated.join(matches, ["document", "line_no"], "left_anti")
    )


def recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each recurring `template` as text, with its `n_documents` and `first_doc_id`."""
    lines, templates = _parse_lines(docs, _compute_line_signatures(docs, tree), tree)
    template_texts = templates.select("template_id", "template").distinct()
    recurring = _find_recurring_templates(lines, tree.min_documents).join(
        template_texts, "template_id"
    )
    return recurring.selectExpr(
        "template", "n_documents", "first.doc_id AS first_doc_id"
    )


def _compute_line_signatures(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Compute each line's `leaf` and, for long lines, a hash of the tokens as `literal_id`."""
    literal_id = F.when(F.size("tokens") >= tree.long_tokens, F.xxhash64("tokens"))
    lines = _assign_lines_to_leaves(docs, tree).withColumn("literal_id", literal_id)
    return materialize(lines.drop("tokens"), "outlines")


def _find_repeated_long_lines(signatures: DataFrame, spare_copies: bool) -> DataFrame:
    lines = signatures.selectExpr("document", "line_no", "literal_id AS template_id")
    lines = lines.filter("template_id IS NOT NULL")
    repeated = materialize(
        _find_recurring_templates(lines, 2).drop("n_documents"), "repeated-lines"
    )
    is_first = (
        "document.text_hash = first.text_hash" if spare_copies else "document = first"
    )
    matches = lookup(lines, repeated, "template_id", "document")
    return matches.selectExpr(
        "document", "line_no", "template_id", f"{is_first} AS is_first"
    )


def _parse_lines(
    docs: DataFrame, signatures: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame]:
    """Return the lines assigned a `template_id`, and the `template` for each `wording_id`.

    Most prose lines fall in nearly empty leaves and are filtered out early. The rest are
    deduplicated so that each distinct normalized line is tokenized once.
    """
    lines = _assign_lines_to_leaves(docs, tree)
    leaves = (
        signatures.groupBy("leaf").count().filter(F.col("count") >= tree.min_documents)
    )
    candidates = lookup(
        lines, materialize(leaves.select("leaf"), "leaves"), "leaf", "document"
    )
    normalized = candidates.select(
        "document", "line_no", "leaf", _normalize_line(tree).alias("wording")
    )
    normalized = materialize(
        normalized.withColumn("wording_id", F.xxhash64("wording")), "lines"
    )
    templates = materialize(_mine_templates(normalized, tree), "templates")
    template_ids = templates.select("wording_id", "template_id")
    return (
        lookup(
            normalized.drop("leaf", "wording"), template_ids, "wording_id", "document"
        ),
        templates,
    )


def _assign_lines_to_leaves(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    exploded = F.posexplode(F.split(text_or_empty(), "\n")).alias("line_no", "line")
    lines = docs.select(document_key().alias("document"), "text").select(
        "document", exploded
    )
    lines = with_column_evaluated_once(
        lines, "tokens", extract_words(F.col("line"))
    ).drop("line")
    leaf = F.xxhash64(
        F.size("tokens"), _mask_variables(F.slice("tokens", 1, tree.depth))
    )
    return lines.filter(F.size("tokens") > 0).withColumn("leaf", leaf)


def _mask_variables(tokens: Column) -> Column:
    return F.transform(
        tokens, lambda token: F.when(_contains_variable(token), VALUE).otherwise(token)
    )


def _contains_variable(text: Column) -> Column:
    return text.rlike(_VARIABLE_PATTERN)


def _normalize_line(tree: TemplateTree) -> Column:
    unmasked = F.concat_ws(" ", "tokens")
    is_table = F.size(
        F.filter("tokens", _contains_variable)
    ) > tree.max_value_share * F.size("tokens")
    masked = F.concat_ws(" ", _mask_variables(F.col("tokens")))
    return F.when(~_contains_variable(unmasked) | is_table, unmasked).otherwise(masked)


def _mine_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    line_counts = lines.groupBy("leaf", "wording_id", "wording").agg(
        F.count("*").alias("n_lines")
    )
    tokens = (
        materialize(line_counts, "wordings")
        .withColumn("tokens", F.split("wording", " "))
        .withColumn("length", F.size("tokens"))
        .select("leaf", "wording_id", "n_lines", "length", F.posexplode("tokens"))
        .withColumnsRenamed({"pos": "place", "col": "token"})
        .withColumn("cell", F.xxhash64("leaf", "place", "token"))
    )
    token_counts = tokens.groupBy("cell").agg(F.sum("n_lines").alias("count"))
    frequent_tokens = token_counts.filter(F.col("count") >= tree.min_documents)
    supported_lines = (
        lookup(
            tokens,
            materialize(frequent_tokens, "frequent-tokens"),
            "cell",
            "wording_id",
        )
        .groupBy("wording_id", "length")
        .agg(F.collect_list(F.struct("count", "place", "token")).alias("frequent"))
        .filter(F.size("frequent") / F.col("length") >= tree.similarity)
        .withColumn("constants", _select_constant_tokens(tree))
    )
    templates = supported_lines.select(
        "wording_id", _render_template().alias("template")
    )
    return templates.withColumn("template_id", F.xxhash64("template"))


def _select_constant_tokens(tree: TemplateTree) -> Column:
    """Return `place` and `token` for `frequent` tokens above `constant_share` of the support."""
    counts = F.sort_array(F.col("frequent")["count"], asc=False)
    support_counts = F.filter(
        counts, lambda _, rank: (rank + 1) / F.col("length") >= tree.similarity
    )

    def filter_by_count(threshold: Column) -> Column:
        constants = F.filter("frequent", lambda entry: entry["count"] > threshold)
        return F.transform(constants, lambda entry: entry.dropFields("count"))

    return compute_once(tree.constant_share * F.get(support_counts, 0), filter_by_count)


def _render_template() -> Column:
    """Render a template of `length` tokens, with wildcards at positions not in `constants`."""
    positions = F.array_except(
        F.sequence(F.lit(0), F.col("length") - 1), F.col("constants.place")
    )
    wildcards = F.transform(
        positions,
        lambda pos: F.struct(pos.alias("place"), F.lit(WILDCARD).alias("token")),
    )
    return F.concat_ws(" ", F.sort_array(F.concat("constants", wildcards))["token"])


def _find_recurring_templates(lines: DataFrame, min_documents: int) -> DataFrame:
    return (
        lines.select("template_id", "document")
        .distinct()
        .groupBy("template_id")
        .agg(
            F.count("*").alias("n_documents"),
            earliest_document(F.col("document")).alias("first"),
        )
        .filter(F.col("n_documents") >= min_documents)
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining, lambda line_no: F.get(lines, line_no)), "\n"
        )

    return compute_once(F.split(text, "\n"), join_remaining_lines)
