"""Benchmark passages in documents, by a prefix-filtered join of word sets.

Every benchmark item is cut into windows of consecutive words. The words of a window are ordered by
how often the corpus holds them, and since a window must be contained whole, the prefix that has to be
joined is a single word: its rarest. A document word that equals it fixes where the window would lie;
windows that would begin before the text or end after it are dropped, and the rest are compared word
by word in the text itself.

The work grows with the corpus and the benchmark, never with pairs of documents: a passage that many
documents share costs each of them the same. The small tables are saved first, so Spark knows their
real size, broadcasts them while that fits its threshold and shuffles them otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.workspace import Workspace

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and lower-case letters separates words; all else is part of them.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Words of ``text`` after A-Z are lower-cased; none for null."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """``(item_id, window)``: each run of ``width`` words of an item, or all words of a shorter one."""
    return (
        benchmark.select("item_id", words("text").alias("w")).filter("size(w) > 0")
        .select("item_id", F.expr(
            f"explode(transform(sequence(0, greatest(size(w) - {width}, 0)), i -> slice(w, i + 1, {width})))"
        ).alias("window"))
        .distinct()
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 13, share: int = 20, work: Workspace | None = None
) -> DataFrame:
    """How much of each document repeats benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns are
    ignored. A document word is hit if it lies in any occurrence of a window of ``width`` consecutive
    item words. One row per row of ``docs``: ``doc_id``, ``text_hash`` (of the text, to tell rows with
    one id apart), ``n_words``, ``n_hit``, ``items`` (sorted ids, as text, of items with an occurring
    window) and ``contaminated`` (some word is hit and ``share * n_hit >= n_words``).

    Null and empty texts have no words and are clean; an empty benchmark hits nothing. Items without an
    id still hit words but are not listed.
    """
    work = work or Workspace(docs.sparkSession, "decontamination")
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    windows = work.save(
        item_windows(benchmark, width).withColumn("window_id", F.monotonically_increasing_id()), "windows",
        rows=100 * benchmark.count(),
    )
    rows = windows.count()
    placed = windows.select("window_id", F.size("window").alias("length"), F.posexplode("window").alias("offset", "word"))
    vocabulary = work.save(placed.select("word").distinct(), "vocabulary", rows=rows)

    at = texts.select(words("text").alias("w")).select(F.explode("w").alias("word"))
    frequency = work.save(at.join(vocabulary, "word").groupBy("word").count(), "frequency", rows=rows)
    # Words that the corpus lacks rule their windows out, so the inner join below may drop them first.
    complete = placed.join(frequency, "word", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    rarest = work.save(
        complete.groupBy("window_id").agg(F.min(F.struct("count", "word", "offset", "length")).alias("r"))
        .filter("r.count > 0").select("window_id", "r.word", "r.offset", "r.length"),
        "rarest",
        rows=rows,
    )
    candidates = (
        texts.select("doc_id", "text_hash", words("text").alias("w"))
        .select("doc_id", "text_hash", F.size("w").alias("n"), F.posexplode("w").alias("pos", "word"))
        .join(rarest, "word")
        .withColumn("start", F.col("pos") - F.col("offset"))
        .filter("start >= 0 AND start + length <= n")
        .select("doc_id", "text_hash", "start", "window_id")
        .distinct()
        .join(windows, "window_id")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("start", "item_id", F.array_join("window", " ").alias("text"),
                                     F.size("window").alias("length"))).alias("found"))
    )
    candidates = work.save(candidates, "candidates")
    # The words are bound to a lambda variable so that a text is split once, not once for each candidate.
    found = F.transform(F.array(words("text")), lambda w: F.filter(
        "found", lambda c: F.array_join(F.slice(w, c["start"] + 1, c["length"]), " ") == c["text"]
    ))[0]
    hits = (
        texts.withColumn("doc_key", F.coalesce("doc_id", F.lit(0)))
        .join(
            candidates.select(F.coalesce("doc_id", F.lit(0)).alias("doc_key"), "text_hash", "found"),
            ["doc_key", "text_hash"],
        )
        .select("doc_key", "text_hash", found.alias("found"))
        .filter("size(found) > 0")
        .select(
            "doc_key", "text_hash",
            F.expr("size(array_distinct(flatten(transform(found, c -> sequence(c.start, c.start + c.length - 1)))))")
            .cast("bigint").alias("n_hit"),
            F.expr("array_sort(array_distinct(filter(transform(found, c -> string(c.item_id)), i -> i IS NOT NULL)))")
            .alias("items"),
        )
        .dropDuplicates(["doc_key", "text_hash"])
    )
    hits = work.save(hits, "hits")
    sized = texts.select(
        "doc_id", F.coalesce("doc_id", F.lit(0)).alias("doc_key"), "text_hash",
        F.size(words("text")).cast("bigint").alias("n_words"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return sized.join(hits, ["doc_key", "text_hash"], "left").select(
        "doc_id", "text_hash", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
