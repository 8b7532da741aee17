"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) with the rows that the stage before it kept, and returns
the rows to go on with; :func:`run` writes each stage's result and reads it back for the next.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.contamination import contaminated
from spendlens.llm.jobs import END_ID, MIN_QUALITY, read, tokenizer_path
from spendlens.llm.lines import deduplicate_lines
from spendlens.llm.near_duplicates import near_duplicates
from spendlens.llm.packing import pack
from spendlens.llm.quality import fit_quality, quality_score
from spendlens.session import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    model = fit_quality(docs, read(spark, data_dir, "labels"))
    return docs.filter(quality_score("text", model) >= MIN_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without lines that repeat an earlier one; a document that had nothing else goes."""
    kept = deduplicate_lines(docs)
    return kept.filter("lines_removed = 0 OR trim(text) != ''").withColumn(
        "n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(
        docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    others = near_duplicates(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a copy of a benchmark item."""
    leaks = contaminated(docs, read(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of tokenised documents that fill training sequences."""
    return pack(docs, tokenizer_path(), end_id=END_ID)


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; results lie in the shared checkpoint folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
