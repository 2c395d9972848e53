"""Every stage of the corpus pipeline on a few made-up documents with odd rows and clashing column names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

OWN = ["score", "predicted", "n_words", "n_removed", "mix_pass", "rest"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    # Made-up prose; the second text differs from the first in one word, and the fourth repeats a passage of the third.
    first, third, own = ([f"{rng.choice('bcdfg')}a{i}{x}" for i in range(60)] for x in "xyz")
    near = [*first[:30], "other", *first[31:]]
    texts = [" ".join(first), " ".join(near), "\n".join(third), "\n".join([*own, *third[:30]]), "a  b\n\tc", "", None, "a  b\n\tc"]
    rows = [(i, t, f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    rows += [(None, "no id, one", None, 10), (None, "no id, two", None, 10)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    return table.select("*", *[F.lit(f"own {c}").alias(c) for c in OWN])


def _checked(found, docs):
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(r[c] == f"own {c}" for r in rows for c in OWN)
    return sorted(((r["doc_id"] if r["doc_id"] is not None else -1, r["text"] or "") for r in rows))


def _all(docs):
    return sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["text"] or "") for r in docs.collect())


def test_clean_documents_pass_the_toxicity_stage(spark, docs, tiny_dir):
    assert _checked(pipeline.drop_toxic(spark, docs, tiny_dir), docs) == _all(docs)


def test_one_document_of_each_group_stays(spark, docs, tiny_dir):
    kept = _checked(pipeline.drop_near_copies(spark, docs, tiny_dir), docs)
    assert [i for i, _ in kept] == [-1, -1, 0, 2, 3, 4, 5]


def test_cut_documents_keep_their_line_breaks(spark, docs, tiny_dir):
    found = pipeline.cut_repeated_passages(spark, docs.where("doc_id is null or doc_id <> 1"), tiny_dir)
    before, after = dict(_all(docs)), dict(_checked(found, docs))
    assert after[3] == before[3][: len(after[3])] and after[3].count("\n") == 60
    assert all(after[i] == before[i] for i in (0, 2, 4, 5, 6, 7))
    assert found.where("n_chars <> char_length(text)").count() == 0


def test_the_mix_reads_every_document(spark, docs, tiny_dir):
    assert set(_checked(pipeline.mix(spark, docs, tiny_dir), docs)) == set(_all(docs))


def test_stages_accept_an_empty_table(spark, docs, tiny_dir):
    for _, stage in pipeline.STAGES[:-1]:
        assert _checked(stage(spark, docs.where("false"), tiny_dir), docs) == []
