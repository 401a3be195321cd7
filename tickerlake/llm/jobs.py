"""The operators as jobs over a folder of tables: functions of ``(spark, source_dir)``.

Each applies its operator to a whole table with production settings. Results
that would repeat texts or files carry their sizes and digests instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (
    archives,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeated_lines as lines,
    resampling,
    sharding,
    token_shards,
    tokens,
    toxicity,
    vector_duplicates,
)
from tickerlake.session import fresh_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level byte-pair tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place all documents in 40 shards of nearly equal bytes."""
    placed = sharding.shard_documents(_table(spark, source_dir, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages into web archives, read these back and report each record."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url", "html")
    records = archives.read_archives(archives.write_archives(pages, fresh_path(spark, "archives")))
    page = lambda column: F.regexp_extract(column, "^urn:page:([0-9-]+)$", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure all documents and say which of them the quality rules keep."""
    judged = quality.judge_documents(_table(spark, source_dir, "documents"))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", "source")


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the personal data in all documents."""
    found = personal_data.find_personal_data(_table(spark, source_dir, "documents"))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles are at least 80% the same."""
    return near_duplicates.similar_classes(_table(spark, source_dir, "documents"), percent=80, width=5)


def tokenize_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents and decode them again."""
    return tokens.encode_documents(_table(spark, source_dir, "documents"), word_tokenizer()).drop("ids")


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all sources to their target weights, one and a half times the corpus in all."""
    mixed = mixing.mix_sources(_table(spark, source_dir, "documents"), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents for toxicity; a fifth of the ids is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return toxicity.score_toxicity(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"), held_out)


def find_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every line and every longer passage of any document that already occurs earlier."""
    return lines.repeated_text(_table(spark, source_dir, "documents"))


def group_similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all embeddings connected by a cosine of at least 0.9."""
    return vector_duplicates.similar_vectors(_table(spark, source_dir, "embeddings"), threshold=0.9)


def resample_towards_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark texts and draw a tenth of them."""
    drawn = resampling.resample(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), percent=10)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def write_and_look_up_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary shards and look every document up again by its id."""
    documents = _table(spark, source_dir, "documents")
    folder = fresh_path(spark, "token-shards")
    token_shards.write_token_shards(documents, folder, word_tokenizer(), end_id=2)
    found = token_shards.read_token_shards(spark, folder, documents.select("doc_id"))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
