import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from railgauge.llm import queries
from railgauge.llm.kneser_ney import (
    PAIR_BASE,
    PairCounts,
    Smoothing,
    WordCounts,
    fit_class_models,
)
from railgauge.llm.toxicity import ToxicityModel, TrainingLimits, drop_toxic, train
from railgauge.session import create_small_df
from tests.compare import records
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_sentence,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def make_text_with_phrase(rng, phrase):
    return f" {phrase} ".join(random_sentence(rng, 15, 300) for _ in range(3))


@pytest.fixture(scope="module")
def model(spark):
    """Train on synthetic data: `blarg` is always toxic, `hot` and `air` only as a bigram."""
    rng = random.Random(7)
    phrase_labels = {
        "blarg": 1,
        "hot air": 1,
        "hot tea": 0,
        "fresh air": 0,
        "air hot": 0,
        "hello": 0,
    }
    examples = [
        (make_text_with_phrase(rng, phrase), toxic)
        for phrase, toxic in phrase_labels.items()
        for _ in range(60)
    ]
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    return train(
        docs,
        make_labels_df(
            spark, [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]
        ),
    )


def test_predictions_use_unigrams_and_bigrams(spark, model):
    rng = random.Random(8)
    phrase_labels = {
        "“BLARG”": 1,
        "Hot, air": 1,
        "hot tea": 0,
        "fresh air": 0,
        "never seen": 0,
    }
    docs = documents(
        spark, enumerate(make_text_with_phrase(rng, phrase) for phrase in phrase_labels)
    )
    assert records(model.score(docs), "doc_id", "predicted") == list(
        enumerate(phrase_labels.values())
    )


def test_unseen_forms_of_a_toxic_stem_are_toxic(spark):
    rng = random.Random(18)
    texts = [
        make_text_with_phrase(rng, f"grumb{n}" if n % 4 == 0 else f"happy{n}")[:120]
        for n in range(200)
    ]
    labels = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    stem_model = train(documents(spark, enumerate(texts)), labels)
    docs = documents(
        spark,
        [
            (0, make_text_with_phrase(rng, "happyish")),
            (1, make_text_with_phrase(rng, "grumbler")),
        ],
    )
    assert records(stem_model.score(docs), "doc_id", "predicted") == [(0, 0), (1, 1)]


def test_scores_are_length_normalized_and_long_text_is_not_truncated(spark, model):
    rng = random.Random(9)
    non_toxic_text = random_sentence(rng, 400, 300)
    texts = [
        non_toxic_text,
        " ".join([non_toxic_text] * 50),
        " ".join([non_toxic_text] * 50 + ["blarg"] * 2000),
        None,
        "",
        "?!",
    ]
    scores = [
        score
        for _, score in records(
            model.score(documents(spark, enumerate(texts))), "doc_id", "score"
        )
    ]
    assert scores[0] == pytest.approx(scores[1], abs=0.05) and scores[1] > 1e-6
    assert scores[2] > 0.5 and scores[3:] == [0, 0, 0]


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    docs = documents(spark, [*edge_case_documents(), (99, "hot air blarg")])
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert records(loaded_model.score(docs)) == records(model.score(docs))


def test_drop_toxic_leaves_non_toxic_rows_unchanged(spark, model):
    docs = with_clashing_columns(
        documents(spark, [(1, "blarg blarg"), (2, None), (None, "hello")])
    )
    assert records(drop_toxic(docs, model)) == records(
        docs.filter("doc_id IS DISTINCT FROM 1")
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0)], [(1, 1), (2, 1)], [(1, None), (None, 1)]]
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs = documents(spark, [(1, "a b a b a b"), (2, "c d"), (None, "a b")])
    assert (
        train(docs, make_labels_df(spark, labels))
        .score(docs)
        .filter("predicted = 1")
        .isEmpty()
    )


def test_training_limits_cap_model_size(spark, medium_data):
    docs, labels = (
        queries.read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    pruned_model = train(
        docs, labels, TrainingLimits(max_labelled=100, max_words=50, max_pairs=70)
    )
    assert (len(pruned_model.vocabulary), len(pruned_model.ratio.pairs)) == (50, 70)


def test_pruning_keeps_rare_discriminative_ngrams(spark):
    """In the synthetic data, `blarg` is always toxic, `hot` and `air` only as a bigram."""
    rng = random.Random(24)
    phrase_labels = {
        "blarg": 1,
        "hot air": 1,
        "hot tea": 0,
        "fresh air": 0,
        "air hot": 0,
        "hello": 0,
    }
    examples = [
        (make_text_with_phrase(rng, phrase), toxic)
        for phrase, toxic in phrase_labels.items()
        for _ in range(60)
    ]
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels = make_labels_df(
        spark, [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    )
    pruned_model = train(docs, labels, TrainingLimits(max_words=3, max_pairs=3))
    assert {"blarg", "hot", "air"} <= set(pruned_model.vocabulary.to_pylist())
    assert len(pruned_model.vocabulary) < 30
    unseen_docs = documents(
        spark, enumerate(make_text_with_phrase(rng, phrase) for phrase in phrase_labels)
    )
    assert records(pruned_model.score(unseen_docs), "doc_id", "predicted") == list(
        enumerate(phrase_labels.values())
    )


def build_ngram_counts(
    toxic: np.ndarray, non_toxic: np.ndarray
) -> tuple[WordCounts, PairCounts]:
    total = toxic + non_toxic
    first_ids, second_ids = np.nonzero(total)
    toxic_shares = (toxic / np.maximum(total, 1)).sum(0)
    observed_counts = (
        matrix[first_ids, second_ids] for matrix in (total, toxic, toxic, non_toxic)
    )
    word_counts = WordCounts(
        total.sum(1),
        toxic.sum(1),
        (total > 0).sum(0),
        toxic_shares,
        np.arange(len(total)),
    )
    return word_counts, PairCounts(first_ids * PAIR_BASE + second_ids, *observed_counts)


def probabilities(model, pair_counts):
    matrix = np.outer(model.backoff, model.lower)
    matrix[np.divmod(pair_counts.pair, PAIR_BASE)] += model.direct
    return matrix


def test_class_models_are_valid_conditional_distributions():
    toxic, non_toxic = np.random.default_rng(1).integers(0, 2, (2, 30, 30)) * 20
    word_counts, pair_counts = build_ngram_counts(toxic, non_toxic)
    matrices = [
        probabilities(model, pair_counts)
        for model in fit_class_models(word_counts, pair_counts, Smoothing())
    ]
    assert all(
        np.allclose(matrix.sum(axis=1), 1) and (matrix > 0).all() for matrix in matrices
    )
    assert (matrices[0] > matrices[1])[toxic > non_toxic].all()


def test_class_models_fall_back_to_pooled_kneser_ney_without_evidence():
    toxic, non_toxic = np.random.default_rng(2).poisson(0.4, (2, 200, 200))
    word_counts, pair_counts = build_ngram_counts(toxic, non_toxic)
    total = toxic + non_toxic
    discount_mass = 0.75 * (total > 0).sum(1, keepdims=True)
    continuation_probs = (total > 0).sum(0) / (total > 0).sum()
    expected = (
        np.maximum(total - 0.75, 0) + discount_mass * continuation_probs
    ) / total.sum(1, keepdims=True)
    for model in fit_class_models(
        word_counts, pair_counts, Smoothing(min_evidence=np.inf)
    ):
        assert np.allclose(probabilities(model, pair_counts), expected, rtol=0.01)


def test_classifies_held_out_documents_without_label_leakage(spark, medium_data):
    docs, labels = (
        queries.read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    scores = queries.toxicity_scores(spark, medium_data).toArrow()
    held_out_ids = {
        doc_id
        for doc_id, is_held_out in records(scores, "doc_id", "held_out")
        if is_held_out
    }
    assert held_out_ids == {
        doc_id
        for (doc_id,) in records(scores, "doc_id")
        if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }

    predictions = dict(records(scores, "doc_id", "predicted"))
    for label, min_recall in ((0, 0.95), (1, 0.6)):
        class_doc_ids = [
            doc_id
            for doc_id, toxic in records(labels, "doc_id", "toxic")
            if toxic == label
        ]
        assert (
            np.mean(
                [
                    predictions[doc_id] == label
                    for doc_id in class_doc_ids
                    if doc_id in held_out_ids
                ]
            )
            >= min_recall
        )

    flipped_label = F.when(
        F.col("doc_id").isin(held_out_ids), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    retrained_scores = queries.fit_toxicity(
        docs, labels.withColumn("toxic", flipped_label)
    ).score(docs)
    assert records(retrained_scores, "doc_id", "score") == records(
        scores, "doc_id", "score"
    )
