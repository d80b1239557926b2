"""Toxicity scores from class-conditional Kneser-Ney models, trained on labelled documents.

Spark counts words and word pairs (bigrams), and `kneser_ney` fits a model to the counts.
Scoring runs in the scan stage, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.llm.batches import (
    LOWERCASE_ALNUM_TRANSLATION,
    TokenizedTexts,
    slice_batches,
    find_run_starts,
    split_words,
    use_small_batches,
)
from railgauge.llm.joins import get_shuffle_partitions
from railgauge.llm.kneser_ney import (
    BOUNDARY,
    FIRST_WORD,
    PAIR_BASE,
    UNKNOWN,
    LikelihoodRatio,
    PairCounts,
    Smoothing,
    WordCounts,
    estimate_pair_shares,
    sigmoid,
    estimate_word_shares,
)
from railgauge.operators.rows import with_column_evaluated_once
from railgauge.storage.scratch import materialize

# Scores are length-normalised: each is the posterior for a text of this many words with the same
# per-word log-likelihood ratio.
NOMINAL_WORDS = 100
THRESHOLD = 0.5

_TRIM_PUNCTUATION = "“”„‘’«»‹›¡¿…–—"
# A rare word falls back to its stem: a prefix plus a marker that never occurs in a word.
_STEM_LETTERS, _STEM_MARK = 5, "*"
# Each class records the words preceding a pair in one half of a 64-bit bitmap, merged with OR.
_CONTEXT_BITS = 32
_PAIR_LISTS = ("pair", "total", "toxic", "contexts")
_BUCKET_SCHEMA = "bucket int, " + ", ".join(
    f"{name} array<bigint>" for name in _PAIR_LISTS
)


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on the training sample size and on the model's non-discriminative features.

    At most `max_labelled` labelled ids are sampled, by lowest hash. Every word, stem and pair seen
    at least `min_count` times is tested, and all discriminative ones are kept regardless of the
    limits. The most frequent of the rest fill the model up to `max_words` and `max_pairs`. Pruned
    words map to their stem or to the unknown token, and pruned pairs back off.
    """

    max_labelled: int = 200_000
    max_words: int = 200_000
    max_pairs: int = 500_000
    min_count: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: pa.Array
    ratio: LikelihoodRatio

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, from 0 to 1, and `predicted`, which is 1 when the score is at least 0.5.

        The score increases with the per-word log-likelihood ratio of toxic to non-toxic, including
        the prior. Null texts and texts without words score 0. Only `text` is read.
        """
        use_small_batches(docs.sparkSession)
        scored = with_column_evaluated_once(docs, "score", self.score_of("text"))
        return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

    def score_of(self, text: Column | str) -> Column:
        vocabulary, ratio = self.vocabulary, self.ratio

        @F.arrow_udf("double")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pair_index = pd.Index(ratio.pairs)
            for texts in slice_batches(batches):
                ids, lengths = _encode_word_ids(texts, vocabulary)
                log_ratios = ratio.of_context[ids[:-1]] + ratio.of_word[ids[1:]]
                positions = pair_index.get_indexer(ids[:-1] * PAIR_BASE + ids[1:])
                log_ratios[positions >= 0] = ratio.of_pair[positions[positions >= 0]]
                totals = np.add.reduceat(
                    log_ratios, np.flatnonzero(ids[:-1] == BOUNDARY)
                )
                per_word = (totals + ratio.prior) / (lengths + 1)
                yield pa.array(
                    np.where(lengths > 0, sigmoid(NOMINAL_WORDS * per_word), 0.0)
                )

        return score_texts(F.make_valid_utf8(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single Parquet row. The path must not already exist."""
        row = {"vocabulary": self.vocabulary.to_pylist(), **vars(self.ratio)}
        table = pa.table({name: [value] for name, value in row.items()})
        spark.createDataFrame(table.cast(_MODEL_SCHEMA)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        words, *tables, prior = (
            column[0] for column in spark.read.parquet(path).toArrow().columns
        )
        ratio = LikelihoodRatio(
            *(table.values.to_numpy() for table in tables), prior.as_py()
        )
        return cls(words.values, ratio)


_MODEL_SCHEMA = pa.schema(
    {
        "vocabulary": pa.list_(pa.string()),
        "pairs": pa.list_(pa.int64()),
        **dict.fromkeys(("of_pair", "of_context", "of_word"), pa.list_(pa.float64())),
        "prior": pa.float64(),
    }
)


def train(
    docs: DataFrame,
    labels: DataFrame,
    limits: TrainingLimits = TrainingLimits(),
    smoothing: Smoothing = Smoothing(),
) -> ToxicityModel:
    """Fit both class models on the full text of the documents labelled 0 or 1 in `labels.toxic`.

    Null ids and null labels are ignored, and an id with conflicting labels is treated as toxic.
    If either class has no documents, the model never predicts toxic.
    """
    use_small_batches(docs.sparkSession)
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limits.max_labelled)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(materialize(sample, "labels")), "doc_id")
        .select(F.make_valid_utf8("text").alias("text"), "toxic")
    )
    vocabulary = _collect_frequent_words(examples, limits.min_count)
    if len(vocabulary) > PAIR_BASE - FIRST_WORD:
        raise ValueError(
            f"over {PAIR_BASE - FIRST_WORD} different words: lower max_labelled"
        )
    pairs = materialize(
        _build_pair_table(examples, vocabulary, limits.min_count), "word-pairs"
    )
    return _fit_model(vocabulary, pairs, limits, smoothing)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows predicted to be toxic, leaving the columns unchanged."""
    use_small_batches(docs.sparkSession)
    return docs.where(model.score_of("text") < THRESHOLD)


def _fit_model(
    vocabulary: pa.Array, pairs: DataFrame, limits: TrainingLimits, smoothing: Smoothing
) -> ToxicityModel:
    """Fit a model on all discriminative features, plus the most frequent others up to `limits`."""
    word_counts = _collect_word_counts(pairs, vocabulary)
    background, word_share = estimate_word_shares(word_counts, smoothing)

    def is_discriminative(counts: PairCounts) -> np.ndarray:
        return np.not_equal(
            *estimate_pair_shares(counts, background, word_share, smoothing)
        )

    discriminative = _filter_pairs(pairs, is_discriminative).toArrow()
    keep = (word_share != background) | (
        word_share != word_share[_get_fallback_ids(vocabulary)]
    )
    keep[:FIRST_WORD] = True
    keep[np.concatenate(np.divmod(discriminative["pair"].to_numpy(), PAIR_BASE))] = True
    keep[
        np.flatnonzero(~keep)[: max(FIRST_WORD + limits.max_words - keep.sum(), 0)]
    ] = True

    def is_neutral_candidate(counts: PairCounts) -> np.ndarray:
        first, second = np.divmod(counts.pair, PAIR_BASE)
        return keep[first] & keep[second] & ~is_discriminative(counts)

    ranked = _filter_pairs(pairs, is_neutral_candidate).orderBy(F.desc("total"), "pair")
    neutral = ranked.limit(max(limits.max_pairs - len(discriminative), 0)).toArrow()
    pair_counts = _to_pair_counts(
        pa.concat_tables([discriminative, neutral]).sort_by("pair")
    )
    ratio = LikelihoodRatio.estimate(word_counts, pair_counts, smoothing)
    return ToxicityModel(vocabulary.filter(keep[FIRST_WORD:]), ratio.of_words(keep))


def _get_fallback_ids(vocabulary: pa.Array) -> np.ndarray:
    """Map each word id to the id it would fall back to if it were out of vocabulary."""
    stems = (
        pc.index_in(_stem_words(vocabulary), vocabulary)
        .fill_null(UNKNOWN - FIRST_WORD)
        .to_numpy()
    )
    is_stem = pc.ends_with(vocabulary, _STEM_MARK).to_numpy(zero_copy_only=False)
    return np.concatenate(
        [np.arange(FIRST_WORD), np.where(is_stem, UNKNOWN, FIRST_WORD + stems)]
    )


def _collect_frequent_words(examples: DataFrame, min_count: int) -> pa.Array:
    counts = examples.mapInArrow(_count_words, "word string, total bigint")
    total = F.sum("total").alias("total")
    stem = F.concat(F.substring("word", 1, _STEM_LETTERS), F.lit(_STEM_MARK))
    term = F.when(F.col("total") >= min_count, F.col("word")).otherwise(stem)
    term_counts = (
        counts.groupBy("word").agg(total).groupBy(term.alias("word")).agg(total)
    )
    ranked = term_counts.where(F.col("total") >= min_count).orderBy(
        F.desc("total"), "word"
    )
    return ranked.toArrow()["word"].combine_chunks()


def _build_pair_table(
    examples: DataFrame, vocabulary: pa.Array, min_count: int
) -> DataFrame:
    """Aggregate counts by second `word` and `pair`, rolling up rare pairs under a null `pair`.

    Counts are shuffled once, as arrays, which compress far better than one row per pair.
    """
    buckets = get_shuffle_partitions(examples)
    bucketed = examples.mapInArrow(
        partial(_count_pairs, vocabulary, buckets), _BUCKET_SCHEMA
    )
    aggs = [F.sum(name).alias(name) for name in ("total", "toxic")]
    aggs.append(F.bit_or("contexts").alias("contexts"))
    pairs = (
        bucketed.repartitionById(buckets, "bucket")
        .select("bucket", F.inline(F.arrays_zip(*_PAIR_LISTS)))
        .groupBy("bucket", "pair")
        .agg(*aggs)
    )

    word = F.col("pair") % PAIR_BASE
    pair_key = F.when(F.col("total") >= min_count, F.col("pair"))
    # Use decimals so that the sum does not depend on aggregation order.
    toxic_share = (F.col("toxic") / F.col("total")).cast("decimal(7, 6)")
    return pairs.groupBy("bucket", word.alias("word"), pair_key.alias("pair")).agg(
        F.count("*").alias("continuations"),
        F.sum(toxic_share).alias("toxic_continuations"),
        *aggs,
    )


def _collect_word_counts(pairs: DataFrame, vocabulary: pa.Array) -> WordCounts:
    names = ("total", "toxic", "continuations", "toxic_continuations")
    sums = (F.sum(name).cast("double").alias(name) for name in names)
    word_ids, *counts = (
        column.to_numpy() for column in pairs.groupBy("word").agg(*sums).toArrow()
    )
    stems = (
        _stem_words(pc.utf8_rtrim(vocabulary, _STEM_MARK))
        .dictionary_encode()
        .indices.to_numpy()
    )
    stem_ids = np.concatenate([np.arange(FIRST_WORD), FIRST_WORD + stems])
    return WordCounts(
        *(np.bincount(word_ids, count, len(stem_ids)) for count in counts), stem_ids
    )


def _filter_pairs(
    pairs: DataFrame, predicate: Callable[[PairCounts], np.ndarray]
) -> DataFrame:
    context_counts = {
        "toxic_contexts": F.bit_count(F.shiftrightunsigned("contexts", _CONTEXT_BITS)),
        "ordinary_contexts": F.bit_count(F.shiftleft("contexts", _CONTEXT_BITS)),
    }
    frequent_pairs = pairs.where("pair IS NOT NULL").withColumns(context_counts)
    frequent_pairs = frequent_pairs.select(
        *(field.name for field in fields(PairCounts))
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.filter(predicate(_to_pair_counts(batch))) for batch in batches)

    return frequent_pairs.mapInArrow(filter_batches, frequent_pairs.schema)


def _to_pair_counts(table: pa.Table | pa.RecordBatch) -> PairCounts:
    return PairCounts(*(table[field.name].to_numpy() for field in fields(PairCounts)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for examples in slice_batches(batches):
        words = _tokenize(examples["text"])
        yield pa.record_batch({"word": words.terms, "total": np.bincount(words.codes)})


def _count_pairs(
    vocabulary: pa.Array, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for examples in slice_batches(batches):
        ids, lengths = _encode_word_ids(examples["text"], vocabulary)
        pairs = ids[:-1] * PAIR_BASE + ids[1:]
        toxic = np.repeat(examples["toxic"].cast(pa.int64()).to_numpy(), lengths + 1)
        prev_ids = np.where(ids == BOUNDARY, BOUNDARY, np.roll(ids, 1))[:-1]
        contexts = 1 << (prev_ids % _CONTEXT_BITS + toxic * _CONTEXT_BITS)
        order = np.argsort(pairs)
        run_starts = find_run_starts(pairs[order])
        counts = {
            "pair": pairs[order[run_starts]],
            "total": np.diff(run_starts, append=len(pairs)),
            "toxic": np.add.reduceat(toxic[order], run_starts),
            "contexts": np.bitwise_or.reduceat(contexts[order], run_starts),
        }
        yield _bucket_counts(counts, buckets)


def _bucket_counts(counts: dict[str, np.ndarray], buckets: int) -> pa.RecordBatch:
    """Pack pair counts into one row of arrays per bucket, bucketing by the second word.

    Ids are in descending frequency order, so only the first `buckets` words can skew a bucket.
    Their pairs are salted with the first word's id.
    """
    first, second = np.divmod(counts["pair"], PAIR_BASE)
    bucket = (np.where(second < buckets, first + second, second) % buckets).astype(
        np.int32
    )
    order = np.argsort(bucket, stable=True)
    run_starts = find_run_starts(bucket[order])
    offsets = np.append(run_starts, len(order))
    columns = {
        name: pa.ListArray.from_arrays(offsets, counts[name][order])
        for name in _PAIR_LISTS
    }
    return pa.record_batch({"bucket": bucket[order[run_starts]], **columns})


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts, LOWERCASE_ALNUM_TRANSLATION)
    return TokenizedTexts(
        pc.utf8_trim(pc.utf8_lower(words.terms), _TRIM_PUNCTUATION),
        words.codes,
        words.starts,
    )


def _stem_words(words: pa.Array) -> pa.Array:
    prefixes = pc.utf8_slice_codeunits(words, 0, _STEM_LETTERS)
    return pc.utf8_replace_slice(prefixes, _STEM_LETTERS, _STEM_LETTERS, _STEM_MARK)


def _encode_word_ids(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word ids, with `BOUNDARY` around each text, and the text lengths."""
    words = _tokenize(texts)
    matches = pc.index_in(
        pa.concat_arrays([words.terms, _stem_words(words.terms)]), vocabulary
    )
    indices = pc.coalesce(
        matches[: len(words.terms)], matches[len(words.terms) :]
    ).cast(pa.int64())
    ids = pc.add(indices, FIRST_WORD).fill_null(UNKNOWN).to_numpy()
    return np.insert(ids[words.codes], words.starts, BOUNDARY), words.lengths
