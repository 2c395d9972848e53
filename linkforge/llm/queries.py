"""The text and vector operators applied to the tables of an input folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm.archives import capture_histories, read_archive, write_archive
from linkforge.llm.fingerprints import compare_with_edits
from linkforge.llm.importance import resample_by_importance
from linkforge.llm.language import identify_languages, train_language_model
from linkforge.llm.mixing import mix_sources
from linkforge.llm.ngram_join import similar_classes
from linkforge.llm.packing import pack_documents
from linkforge.llm.path_dedup import remove_repeated_passages
from linkforge.llm.suffix_dedup import remove_repeated_bytes
from linkforge.llm.target_resampling import resample_to_target
from linkforge.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from linkforge.llm.vector_search import nearest_vectors
from linkforge.session import work_dir


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", *columns)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left in each document after every repeated string of 100 bytes is cut."""
    cut = remove_repeated_bytes(_documents(spark, folder, "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document after every repeated passage of 20 words is cut."""
    cut = remove_repeated_passages(_documents(spark, folder, "text"))
    kept = F.sha2(F.encode("text", "UTF-8"), 256)
    return cut.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often and where each document is read in the flattest mix that repeats no source over twice."""
    return mix_sources(_documents(spark, folder, "source", "text")).drop("text")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return compare_with_edits(_documents(spark, folder, "text"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_documents(spark, folder, "text"), tokenizer)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    classes = similar_classes(_documents(spark, folder, "text"))
    return classes.select(F.col("doc").alias("doc_id"), "class_id", "links")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 100 == 0)


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three of four folds."""
    docs = _documents(spark, folder, "text", "lang")
    model = train_language_model(docs.where(_fold(4) != 2))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, folder: str, toxic: int = 2000, clean: int = 6000) -> ToxicityModel:
    """A model learned from the labelled documents of two of three folds.

    ``toxic`` and ``clean`` bound how many documents of each label are read, chosen by a
    hash of their id.  The model is fitted on the driver, so this also bounds its memory.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(_fold(3) != 1)
    labels = labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = labels.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(toxic)
    sample = sample.unionByName(labels.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(clean))
    return train_toxicity_model(_documents(spark, folder, "text").join(F.broadcast(sample), "doc_id"), toxic + clean)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, and the sentences that cause it."""
    found = score_toxicity(_documents(spark, folder, "text"), toxicity_model(spark, folder))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted", "toxic_sentences")


def resampled_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Half of all documents, drawn by how well a model of good texts explains them."""
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id").hint("shuffle_hash")
    docs = _documents(spark, folder, "text")
    found = resample_by_importance(docs, docs.join(good, "doc_id", "left_semi").select("text"))
    return found.select("doc_id", "log_ratio", "quality", "drawn")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from a web archive, with its place in the archive's index."""
    path = work_dir(spark, "web_archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    found = capture_histories(read_archive(spark, path).drop("payload"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "position")


def resampled_to_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all longer documents whose words are most like those of the benchmark texts."""
    return resample_to_target(_documents(spark, folder, "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
