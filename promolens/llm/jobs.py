"""The corpus operators applied to the tables of a data folder, each ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm.byte_pairs import tokenizer_functions
from promolens.llm.decontamination import contamination
from promolens.llm.embedding_links import vector_links
from promolens.llm.near_duplicates import near_duplicates
from promolens.llm.packed_ids import read_documents, write_tokens
from promolens.llm.page_text import extract_text
from promolens.llm.quality import THRESHOLD, quality_score, train_quality
from promolens.llm.repeated_passages import cut_repeated_passages
from promolens.llm.sharding import balanced_shards
from promolens.llm.web_archive import read_captures, write_archive


def _read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 40 shards of near-equal bytes; texts stay where they are, only sizes move."""
    text = F.coalesce("text", F.lit(""))
    rows = _read(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return balanced_shards(rows, size="size", group="text_hash", identity="doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, and the items they come from."""
    found = contamination(
        _read(spark, data_dir, "documents", "doc_id", "text"), _read(spark, data_dir, "benchmark", "item_id", "text")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents and the one of each that is kept."""
    return near_duplicates(_read(spark, data_dir, "documents", "doc_id", "text"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes and more that an earlier one has."""
    cut = cut_repeated_passages(_read(spark, data_dir, "documents", "doc_id", "text"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The fifth of all documents whose labels no model may learn from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a ranking learned on the labels that are not held out."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    labels = _read(spark, data_dir, "labels", "doc_id", "quality").filter(~held_out())
    scored = docs.withColumn("score", quality_score(train_quality(docs, labels))("text"))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back through their capture index."""
    archive = write_archive(_read(spark, data_dir, "pages", "page_id", "url", "html"))
    back = read_captures(archive, _read(spark, data_dir, "pages", "page_id", "url"), payloads=False)
    return back.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-identical vectors."""
    return vector_links(_read(spark, data_dir, "embeddings", "vec_id", "embedding"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_text(_read(spark, data_dir, "pages", "page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests.

    ``tokenizer`` is a byte-level tokenizer's JSON file; by default the one in the folder ``TOKENIZER_DIR``.
    """
    encode, decode = tokenizer_functions(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = _read(spark, data_dir, "documents", "doc_id", "text").select("doc_id", encode("text").alias("ids"))
    return docs.select("doc_id", "ids", decode("ids").alias("decoded")).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Token ids of all documents written to packed files and read back: where each document begins, and a checksum.

    Every document ends with ``end_id``; ``tokenizer`` is a JSON file, by default the one in ``TOKENIZER_DIR``.
    """
    store = write_tokens(
        _read(spark, data_dir, "documents", "doc_id", "text"),
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id,
    )
    return read_documents(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
