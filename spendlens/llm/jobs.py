"""Jobs over a folder of Parquet tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .contamination import contaminated
from .lines import deduplicate_lines
from .main_text import fit_weights, main_text
from .near_duplicates import near_duplicates
from .packing import pack
from .passages import shared_passages
from .personal_data import KINDS, personal_data
from .quality import fit_quality, held_out, quality_score
from .token_counts import token_count
from .toxicity import fit_toxicity, toxicity
from .vectors import near_vectors

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
TOKENIZER = "word_bpe_49k.json"  # a file in the folder that TOKENIZER_DIR names
END_ID = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENS = 1024


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one, also with small edits."""
    return deduplicate_lines(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text("html", fit_weights(pages)).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label that point almost the same way."""
    return near_vectors(read(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that an earlier document has as well, also with changed words."""
    return shared_passages(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = fit_quality(docs, read(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), quality_score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096, with a checksum of each piece's ids."""
    pieces = pack(read(spark, data_dir, "documents"), tokenizer_path(), end_id=END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that copy a benchmark item, also with edits."""
    return contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document, learned from the labelled ones."""
    docs = read(spark, data_dir, "documents")
    tagger = fit_toxicity(docs, read(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity("text", tagger).alias("toxicity")).select(
        "doc_id", "held_out", "toxicity.score", (F.col("toxicity.score") >= MIN_TOXICITY).cast("int").alias("predicted"),
        "toxicity.spans")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    protected = F.filter("spans", lambda s: s["kind"] != "term")
    return personal_data(read(spark, data_dir, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(places(protected), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level tokens of every document, and whether it is too long for one sequence."""
    docs = read(spark, data_dir, "documents")
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_path(BYTE_TOKENIZER)).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > MAX_TOKENS)
