"""From raw documents to token ids: five stages, each a table of its own.

A stage takes (spark, docs, tables_folder) and returns a DataFrame.  ``run`` writes
it to the session's shared folder and hands what was written to the next stage, so a
lost executor costs one stage at most.  All stages but the last return the columns
of documents and a unique key of each row, by which they drop rows: a doc_id may be
missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm import bpe, decontaminate, language, minhash, quality
from leadforge.llm.queries import tokenizer_file
from leadforge.llm.tables import ROW_KEY, read, stored, with_row_keys, without

LEAST_LANGUAGE_SCORE = 0.3  # below it, no language stands out
LEAST_CLOSENESS = 0.7  # below it, the text is in none of the languages learned; held-out labelled texts have 0.75 or more


def _named_by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with each row's key as its doc_id."""
    return docs.withColumn("doc_id", F.col(ROW_KEY))


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality score keeps."""
    docs = with_row_keys(docs)
    return without(docs, quality.rate(docs, read(spark, root, "labels"), carried=[ROW_KEY]).where("NOT kept"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is clearly in one of the languages learned."""
    docs = with_row_keys(docs)
    found = language.identify(docs, carried=[ROW_KEY])
    unknown = (F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE) | (F.col("closeness") < LEAST_CLOSENESS)
    return without(docs, found.where(unknown))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by five-word shingles at similarity 0.8."""
    docs = with_row_keys(docs)
    classes = minhash.near_duplicates(_named_by_row(docs))
    return without(docs, classes.where("NOT kept").select(F.col("doc_id").alias(ROW_KEY)))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    docs = with_row_keys(docs)
    found = decontaminate.overlaps(_named_by_row(docs), read(spark, root, "benchmark"))
    return without(docs, found.select(F.col("doc_id").alias(ROW_KEY)))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with the digest of the text they decode to."""
    return bpe.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("text_sha256")
    )


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; returns the last one's table."""
    docs = with_row_keys(read(spark, root, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
