"""Finds the usual spelling behind rare ones: words that differ by one character, over a variable-length gram index.

Two-letter grams of a vocabulary are too common to tell words apart, and longer ones cost too many entries. So the
gram dictionary keeps longer grams only where shorter ones are frequent, and a word has one gram at each
position: the longest that the dictionary has there. One changed character alters at most so many of them, a
bound worked out for each word from its own grams. Words one edit apart therefore share a gram among the rarest
``bound + 1`` of each, and only these enter the index. An edit lies on one side of a gram it leaves alone, so a list
holds the words that agree in all characters up to the gram's end, or from its start on. Pairs found in a list are
verified character by character.

Lists are spread over the cluster by key and read as a stream. Grams that stay frequent at full length would
have long lists; theirs are split by the characters that must agree on either side of the edit as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.workspace import Workspace

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))  # lower-cases A-Z in UTF-8
SHORTEST, LONGEST = 2, 4  # gram lengths
MOST_GRAMS = 50_000  # grams of each length that the dictionary holds at most
LONG_LIST = 500  # words sharing a gram beyond which its lists are split
_COUNTED_AT_ONCE = 200_000
_VECTOR_LENGTH = 40  # longer words are compared one by one


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in the texts of ``docs``: runs of Latin letters, A-Z lower-cased. Null has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    found.update(RUN.findall(text.as_py().encode().translate(LOWER).decode()))
                if len(found) > _COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(found.keys()), pa.array(found.values(), pa.int64())], ["word", "n"])
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class GramDictionary:
    """Frequent grams with the number of words' positions that each stands at, from the counts of all grams kept."""

    def __init__(self, counts: dict[str, int]):
        self.rest = dict(counts)  # positions where no longer gram of the dictionary stands
        for gram, n in counts.items():
            if len(gram) > SHORTEST:
                self.rest[gram[:-1]] -= n
        self.extended = {gram[:-1] for gram in counts if len(gram) > SHORTEST}

    def grams(self, word: str) -> list[tuple[int, int]]:
        """Where the longest known gram at each position of ``word`` begins and ends."""
        found, size = [], len(word)
        for start in range(size - SHORTEST + 1):
            end = start + SHORTEST
            while end < size and word[start:end] in self.extended and word[start : end + 1] in self.rest:
                end += 1
            found.append((start, end))
        return found

    def most_altered(self, word: str, grams: list[tuple[int, int]]) -> int:
        """The most grams of ``word`` that one inserted, deleted or replaced character can alter.

        Those are the grams across it, and those that end before it and could be longer with another successor.
        """
        change = [0] * (len(word) + 2)
        for start, end in grams:
            change[start] += 1
            change[end + (word[start:end] in self.extended)] -= 1
        most = now = 0
        for step in change:
            now += step
            most = max(most, now)
        return most

    def lists(self, word: str, mark: str = "") -> tuple[list[str], bool]:
        """Keys of the lists that hold ``word``, and whether any edit leaves one of its grams as it is."""
        grams = self.grams(word)
        bound = self.most_altered(word, grams)
        rarest = sorted((self.rest.get(word[s:e], 0), word[s:e], s, e) for s, e in grams)[: bound + 1]
        keys = []
        for n, _, start, end in rarest:
            for side, agreed, other in ((f"{mark}<", word[:end], word[end:]), (f"{mark}>", word[start:], word[:start])):
                if n <= LONG_LIST:
                    keys.append(side + agreed)
                    continue
                # The other part has the edit in its first or its second half, measured on the shorter word.
                for shorter in {max(0, len(other) - 1), len(other)}:
                    half = shorter // 2
                    keys.append(f"{side}{agreed} {shorter}<{other[:half]}")
                    keys.append(f"{side}{agreed} {shorter}>{other[len(other) - shorter + half :]}")
        return list(dict.fromkeys(keys)), bound < len(grams)


def _indexer(counts: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        variable = GramDictionary(counts)
        # Two words can share no variable gram only if each has none that is safe. Those meet by their shortest grams.
        plain = GramDictionary({gram: n for gram, n in counts.items() if len(gram) == SHORTEST})
        for batch in batches:
            keys, rows = [], []
            for row, word in enumerate(batch["word"].to_pylist()):
                found, safe = variable.lists(word)
                if not safe:
                    found = found + plain.lists(word, "=")[0]
                keys += [xxhash.xxh3_64_intdigest(key) - (1 << 63) for key in found]
                rows += [row] * len(found)
            taken = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), batch["word"].take(taken), batch["n"].take(taken)], ["key", "word", "n"])

    return run


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _verified(letters: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """:func:`one_edit_apart` for many pairs of rows at once; the word of ``b`` is as long as that of ``a`` or longer by one."""
    x, y = letters[a], letters[b]
    differs = x != y
    first = differs.argmax(1)
    same_length = lengths[a] == lengths[b]
    replaced = same_length & (differs.sum(1) == 1)
    shifted = (x[:, :-1] != y[:, 1:]) & (np.arange(x.shape[1] - 1) >= first[:, None])
    return replaced | (~same_length & ~shifted.any(1))


def _near_pairs(keys: np.ndarray, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of near words that share a key; rows are sorted by key and word length."""
    lengths = np.fromiter(map(len, words), np.int32, len(words))
    width = min(_VECTOR_LENGTH, int(lengths.max(initial=0))) + 1
    letters = np.array([w[:width] for w in words], f"U{width}").view(np.uint32).reshape(len(words), width)
    here = np.arange(len(words))
    for step in range(1, len(words)):
        here = here[here + step < len(words)]
        here = here[(keys[here] == keys[here + step]) & (lengths[here + step] - lengths[here] <= 1)]
        if not len(here):
            return
        long = lengths[here + step] >= width
        for part in np.array_split(here[~long], len(here) // 100_000 + 1):
            near = part[_verified(letters, lengths, part, part + step)]
            yield near, near + step
        slow = np.array([i for i in here[long].tolist() if one_edit_apart(words[i], words[i + step])], np.int64)
        yield slow, slow + step


def _merged_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of every list, each in both directions. A list that a batch cuts off waits for the next one."""
    waiting: list[pa.RecordBatch] = []

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = table["key"].to_numpy()
        again = keys[1:] == keys[:-1]
        table = table.filter(pa.array(np.append(again, False) | np.append(False, again))).combine_chunks()
        if not len(table):
            return
        word, n = (table[name].combine_chunks() for name in ("word", "n"))
        for a, b in _near_pairs(table["key"].to_numpy(), word.to_pylist()):
            if len(a):
                both, other = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
                yield pa.RecordBatch.from_arrays([word.take(both), word.take(other), n.take(other)], ["word", "near", "near_n"])

    for batch in batches:
        if not len(batch):
            continue
        keys = batch["key"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut == 0 and waiting and waiting[-1]["key"][-1].as_py() == keys[0]:
            waiting.append(batch)
            continue
        yield from pairs(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
        waiting = [batch.slice(cut)]
    if waiting:
        yield from pairs(pa.Table.from_batches(waiting))


def _roots(forms: DataFrame, work: Workspace) -> DataFrame:
    """``word`` and ``root`` for each word with a form, by doubling the steps taken until no root has a form itself."""
    links = work.save(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = work.save(links.join(further, "root", "left"), "roots")
        done = ahead.filter("next IS NOT NULL").isEmpty()
        if done:
            return links
        links = ahead.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2, work: Workspace | None = None
) -> DataFrame:
    """One row for each word of ``docs`` (``text``; other columns are ignored) with at least ``min_length`` characters and ``min_count`` uses.

    ``n`` counts the word, ``n_near`` the words one edit away. Its ``form`` is the most frequent of these (ties: the
    first in code-point order) if that is at least ``ratio`` times as frequent, ``form_n`` its count; otherwise both are
    null. ``root`` is what following forms leads to, the word itself where it has none. Null and empty texts have no
    words, and a table without words gives no rows. ``min_length`` must be 4 or more: the index can't tell shorter words apart.
    """
    if min_length < 4:
        raise ValueError("min_length must be at least 4")
    work = work or Workspace(docs.sparkSession, "spelling-variants")
    words = work.save(word_counts(docs).filter((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    positions = words.agg(F.sum(F.length("word"))).first()[0] or 0
    least = max(LONG_LIST, -(-positions // MOST_GRAMS))
    sizes = F.explode(F.sequence(F.lit(SHORTEST), F.lit(LONGEST))).alias("size")
    grams = (
        words.select("word", sizes).filter(F.length("word") >= F.col("size"))
        .select(F.explode(F.expr("transform(sequence(1, length(word) - size + 1), i -> substring(word, i, size))")).alias("gram"))
        .groupBy("gram").count().filter((F.length("gram") == SHORTEST) | (F.col("count") > least))
    )
    # At most the square of the alphabet and MOST_GRAMS of each greater length.
    counts = {r.gram: r["count"] for r in grams.collect()}

    entries = words.mapInArrow(_indexer(counts), "key bigint, word string, n bigint")
    lists = entries.repartition("key").sortWithinPartitions("key", F.length("word"))
    pairs = lists.mapInArrow(_merged_lists, "word string, near string, near_n bigint").distinct()
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    chosen = -F.col("best.rank") >= ratio * F.col("n")
    rows = work.save(
        words.join(near, "word", "left").select(
            "word", F.when(chosen, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(chosen, -F.col("best.rank")).alias("form_n"),
        ), "forms")
    work.drop(words)
    roots = _roots(rows.filter("form IS NOT NULL"), work)
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
