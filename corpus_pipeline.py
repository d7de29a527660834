"""Prepares the documents of a data folder for training, in five stages.

Each stage is a function of ``(spark, docs, data_dir)`` that works on all the documents its predecessor
kept. :func:`run` writes what a stage returns as Parquet in the shared checkpoint folder and hands the
table read back to the next one, so a lost executor costs one stage at most. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from promolens.llm.byte_pairs import tokenizer_functions
from promolens.llm.decontamination import contamination
from promolens.llm.near_duplicates import near_duplicates
from promolens.llm.quality import THRESHOLD, quality_score, train_quality
from promolens.llm.repeated_passages import cut_repeated_passages
from promolens.llm.workspace import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality ranking, learned from ``labels``, rejects."""
    model = train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(quality_score(model)("text") >= THRESHOLD)


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` as ``doc_id``, ``text`` and ``row``: its other columns, out of the way of any names used here.

    This ``doc_id`` numbers the rows in the order of their ids, those without one last, so that rows which
    share an id or have none are told apart.
    """
    others = F.struct(*(F.col(c) for c in docs.columns if c != "text"))
    row = F.struct(others.alias("others"), F.col("text").isNotNull().alias("has_text"))
    ordered = docs.select("doc_id", "text", row.alias("row")).orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return ordered.select(F.monotonically_increasing_id().alias("doc_id"), "text", "row")


def _restored(rows: DataFrame, docs: DataFrame, changed: dict[str, Column]) -> DataFrame:
    """The columns of ``docs`` out of ``row``, but for those in ``changed``."""
    others = F.col("row.others")
    return rows.select(*((changed[c] if c in changed else others.getField(c)).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles, whatever ids its rows have.

    Documents without words are all kept; an empty table stays empty.
    """
    keyed = Workspace(spark, "near-duplicate-rows", free_shuffles=True).save(_with_keys(docs), "keyed")
    groups = near_duplicates(keyed.select("doc_id", "text"), percent=80, width=5)
    kept = keyed.join(groups.filter("kept").select("doc_id"), "doc_id", "left_semi")
    return _restored(kept, docs, {"text": F.col("text")})


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes passages that an earlier row has, in the order of ids. Characters cut in two by a span's edge go with it.

    A null text stays null; every row of the table comes back.
    """
    left = cut_repeated_passages(_with_keys(docs), carry="row").withColumn("kept", _whole_characters("kept"))
    changed = {"text": F.when(F.col("row.has_text"), F.col("kept"))}
    if "n_chars" in docs.columns:
        counted = F.length("kept").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.size("spans") > 0, counted).otherwise(F.col("row.others.n_chars"))
    return _restored(left, docs, changed)


@F.arrow_udf(StringType())  # a type object: a type name would need a running session at import
def _whole_characters(kept):
    import pyarrow as pa

    return pa.array([k.as_py().decode("utf-8", "ignore") for k in kept], pa.string())


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that repeat benchmark passages; those without a text have none."""
    found = contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).filter("contaminated")
    marked = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), F.struct("*").alias("row"))
    same = marked["doc_id"].eqNullSafe(found["doc_id"]) & (marked["text_hash"] == found["text_hash"])
    return marked.join(found.select("doc_id", "text_hash"), same, "left_anti").select("row.*")


def add_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the token ids of each text, checked by decoding them, and their number."""
    encode, decode = tokenizer_functions(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = docs.withColumn("token_ids", encode("text"))
    return coded.withColumns({
        "n_tokens": F.size("token_ids"),
        "decodes_exactly": decode("token_ids") == F.coalesce("text", F.lit("")),
    })


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("benchmark contamination", drop_contaminated),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the tokenised documents that are left."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        before, docs = docs, work.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
        work.drop(before)
    return docs
