"""Each operator applied to its whole table: functions of (spark, tables_folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm import (
    bpe, decontaminate, language, licenses, main_text, minhash, quality, repeats, token_files, topk, warc, whitening,
)
from leadforge.llm.tables import read
from leadforge.session import scratch_path


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, from ``folder`` or else the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def byte_bpe_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    return bpe.digests(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of every document: 2-word shingles, similarity 0.8."""
    return minhash.near_duplicates(read(spark, root, "documents"), shingle_words=2)


def token_file_positions(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents written as files and read back: place, number and checksum of each."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json").decode(), path, end_id=2)
    return token_files.with_crc32(token_files.read_tokens(spark, path))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by inner product of whole numbers."""
    return topk.nearest(read(spark, root, "embeddings"), every=50, k=5)


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases, tags and labels of every document."""
    starts = F.col("base_starts")
    found = licenses.scan(read(spark, root, "documents"))
    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        "score", "expressions", "accepted",
    )


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage's place."""
    return decontaminate.overlaps(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with its site's rate as the prior."""
    return quality.rate(read(spark, root, "documents"), read(spark, root, "labels"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    return language.identify(read(spark, root, "documents")).drop("closeness")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back by the archive index."""
    index = warc.write_archives(read(spark, root, "pages"), scratch_path(spark, "archives"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    found = main_text.extract(read(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def text_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and digest of every document without the 13-word windows of earlier documents."""
    cut = repeats.without_repeats(read(spark, root, "documents"), window=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the four leading principal components, whitened."""
    return whitening.whiten(read(spark, root, "embeddings"), count=4)
