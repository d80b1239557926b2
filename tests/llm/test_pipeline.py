import random

import pytest

import corpus_pipeline
from railgauge.llm import bpe, queries
from railgauge.storage.scratch import materialize
from tests.compare import records
from tests.llm.corpus import (
    documents,
    random_sentence,
    with_clashing_columns,
    write_corpus,
)


def test_pipeline_removes_injected_defects_and_tokenizes_clean_text(
    spark, tmp_path, vocabulary
):
    """The documents, toxic word and footer are synthetic."""
    rng = random.Random(17)
    clean = {doc_id: random_sentence(rng, 600) for doc_id in range(60)}
    with_footer = {
        n: f"{clean[n]}\nPrinted on page {n} of the gazette." for n in range(10, 20)
    }
    toxic = {
        n: " blarg ".join(random_sentence(rng, 20) for _ in range(9))
        for n in range(100, 130)
    }
    question = random_sentence(rng, 30)
    overlapping = {
        200: clean[1],
        201: clean[2] + " Amen.",
        202: f"{random_sentence(rng, 300)} {question}",
    }
    texts = (
        clean
        | with_footer
        | toxic
        | overlapping
        | {203: "Printed on page 1 of the gazette."}
    )
    data_dir = write_corpus(
        tmp_path,
        documents=list(texts.items()),
        labels=[(doc_id, 1, int(doc_id in toxic)) for doc_id in range(0, 130, 2)],
        benchmark=[(1, question)],
    )
    decoded = bpe.decode(corpus_pipeline.run(spark, data_dir), vocabulary)
    assert dict(records(decoded, "doc_id", "decoded_text")) == clean | {
        10: with_footer[10]
    }


def test_unlabelled_batch_is_classified_using_training_data_from_data_dir(
    spark, tmp_path
):
    """The documents and toxic word are synthetic."""
    rng = random.Random(21)

    def random_text(is_toxic):
        return (" blarg " if is_toxic else " ").join(
            random_sentence(rng, 20) for _ in range(9)
        )

    data_dir = write_corpus(
        tmp_path,
        documents=[(doc_id, random_text(doc_id < 15)) for doc_id in range(90)],
        labels=[(doc_id, 1, int(doc_id < 15)) for doc_id in range(90)],
    )
    batch = documents(spark, [(1000, random_text(True)), (1001, random_text(False))])
    assert records(corpus_pipeline.remove_toxic(spark, batch, data_dir), "doc_id") == [
        (1001,)
    ]


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_columns(
    request, spark, corpus, name, stage
):
    data_dir = request.getfixturevalue(corpus)
    docs = with_clashing_columns(queries.read_table(spark, data_dir, "documents"))
    result = materialize(stage(spark, docs, data_dir), name)
    assert result.isEmpty() == docs.isEmpty()
    if stage is corpus_pipeline.tokenize:
        assert records(result, "doc_id") == records(docs, "doc_id")
    else:
        assert result.dtypes == docs.dtypes
        assert set(records(result.drop("text", "n_chars"))) <= set(
            records(docs.drop("text", "n_chars"))
        )


def test_remove_boilerplate_recomputes_n_chars(spark, medium_data):
    docs = queries.read_table(spark, medium_data, "documents")
    cleaned = corpus_pipeline.remove_boilerplate(spark, docs, medium_data).toArrow()
    assert all(
        len(text) == n_chars for text, n_chars in records(cleaned, "text", "n_chars")
    )
    assert len(cleaned) > 0.97 * docs.count()
