"""Prepare a corpus for training: filter, deduplicate, mix and pack its documents.

Each stage takes the documents that the one before it kept.  Its result is written as
Parquet and read again, so a stage that fails can be repeated on its own.

Documents have at least ``doc_id``, ``text`` and ``source``; other columns pass through
unchanged, whatever their names, except that ``n_chars`` follows a change to the text.
Null and empty texts are no one's near copy but each other's.  They are never toxic,
and each one kept is packed as an end mark alone.  Repeated rows are near copies, of
which one stays.  Documents without an id are kept apart by their texts.  An empty
table stays empty.
"""

from __future__ import annotations

import os

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm.mixing import mix_sources
from linkforge.llm.ngram_join import without_near_copies
from linkforge.llm.packing import pack_documents
from linkforge.llm.path_dedup import remove_repeated_passages
from linkforge.llm.queries import toxicity_model
from linkforge.llm.tables import BATCH_BYTES, TEXT_BATCH, stored
from linkforge.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the folder's labels, does not reject."""
    model = toxicity_model(spark, sf_dir)
    return with_own_columns(docs, lambda d: score_toxicity(d, model).where("predicted = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group with a five-word shingle similarity of 0.8 or more."""
    return without_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 20 words that an earlier one holds."""

    def cut(texts: DataFrame) -> DataFrame:
        return remove_repeated_passages(texts, keep_spacing=True).where("n_removed < n_words or n_words = 0")

    return with_length(with_own_columns(docs, cut))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources up to one and a half times as often as those of the largest."""
    return with_own_columns(docs, lambda d: mix_sources(d, passes=1.5))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all tokens in training sequences of 2,048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def with_own_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after ``stage``, with none replaced by a column that the stage adds."""
    used = ["doc_id", "source", "text"]
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("own_columns")
    done = stage(docs.select(*used, others))
    return done.select(*[F.col("text") if c == "text" else F.col("own_columns").getField(c).alias(c) for c in docs.columns])


def with_length(docs: DataFrame) -> DataFrame:
    """The same columns, with ``n_chars``, if there is one, counted again after a change to the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage with texts sent to Python a few MB at a time; the session keeps that setting until its rows are written."""

    def prepared(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(BATCH_BYTES, str(TEXT_BATCH))
        return stage(spark, docs, sf_dir)

    return prepared


STAGES = [
    ("toxicity", in_small_batches(drop_toxic)),
    ("near_copies", in_small_batches(drop_near_copies)),
    ("repeated_passages", in_small_batches(cut_repeated_passages)),
    ("source_mix", in_small_batches(mix)),
    ("packing", in_small_batches(pack)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
