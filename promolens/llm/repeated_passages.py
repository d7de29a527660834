"""Passages that an earlier document already has, found by prefix-free parsing.

A rolling hash sets triggers in the text: the position whose hash is the smallest of all in a string of
``width`` bytes. Every string of that length holds its own trigger, and equal strings hold it at the same
place, so the text between triggers parses into phrases that are alike wherever a passage repeats. The
dictionary is the set of distinct phrases, each with the smallest document that has it. Grouping its
suffixes by their trigger and a hash of their first ``width`` bytes then tells for every string of the corpus
which document has it first. Only phrases whose trigger occurs in several documents are compared at all.

The groups are formed in different tasks. Documents are packed into chunks of a few
megabytes. Chunks ask, in packed arrays dealt by trigger, and get one bit or one word for each question
back, in the order asked. A phrase is sent once for each chunk however many copies the chunk has, so
passages shared by very many documents load no task more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promolens.llm.textbytes import BYTE_VALUES, mix, text_bytes
from promolens.llm.workspace import Workspace

CHUNK_BYTES = 2 << 20
GRAM = 20  # bytes under the rolling hash
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NO_ID = 2**63 - 1
_PARTS_BYTES, _MOST_PARTS = 16 << 20, 100_000


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, with the bytes of equal weight side by side."""
    raw = b""
    if len(values):
        raw = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T).tobytes()
    return len(raw).to_bytes(8, "little") + (pa.compress(raw, "zstd", asbytes=True) if raw else b"")


def _unpack(packed: bytes, dtype, row: int = 1) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    if not size:
        return np.zeros((0, row) if row > 1 else 0, dtype)
    raw = np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True), np.uint8)
    out = np.ascontiguousarray(raw.reshape(np.dtype(dtype).itemsize * row, -1).T).view(dtype)
    return out if row > 1 else out.reshape(-1)


def phrases(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """``(first, count, lead, key)`` of every phrase of some documents laid end to end.

    The ``count`` strings of ``width`` bytes from ``first`` on share one trigger, ``lead`` bytes after
    ``first``; ``key`` is its hash (48 bits). No string crosses a border between documents.
    """
    if len(data) < width:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    inside = np.ones(len(data), bool)
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        inside[max(begin, end - width + 1) : end] = False
    inside = inside[: len(data) - width + 1]
    sums, base = {1: BYTE_VALUES[data]}, {1: _BASE}
    for size in (2, 4, 8, 16):
        half = size // 2
        sums[size] = sums[half][:-half] * base[half] + sums[half][half:]
        base[size] = base[half] * base[half]
    hashes = sums[16][: len(data) - GRAM + 1] * base[4] + sums[4][16:]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    # The 48-bit hash above a 6-bit distance: the minimum is the leftmost of equal hashes, wherever it lies.
    least = (hashes >> np.uint64(16)) << np.uint64(6)
    places, reach = width - GRAM + 1, 1
    while reach < places:
        step = min(reach, places - reach)
        least = np.minimum(least[:-step], least[step:] + np.uint64(step))
        reach += step
    trigger = np.arange(len(least)) + (least & np.uint64(63)).astype(np.int64)
    begins, ends = inside.copy(), inside.copy()
    turn = trigger[1:] != trigger[:-1]
    begins[1:] &= turn | ~inside[:-1]
    ends[:-1] &= turn | ~inside[1:]
    first = np.flatnonzero(begins)
    # Smallest hashes crowd at the low end. An odd factor spreads them over all 48 bits and keeps them distinct.
    keys = ((least[first] >> np.uint64(6)) * _BASE) & np.uint64(2**48 - 1)
    return first, np.flatnonzero(ends) - first + 1, trigger[first] - first, keys


class _Chunk:
    """The documents of one chunk row, and their phrases when asked for."""

    def __init__(self, row: dict):
        self.ids = _unpack(row["ids"], np.int64)
        self.offsets = _unpack(row["offsets"], np.int64)
        self.data = _unpack(row["texts"], np.uint8)


def _pack_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _copied(rows: pa.RecordBatch) -> pa.RecordBatch:
    """``rows`` in memory of their own, so that they don't keep the texts they came with."""
    return rows.take(pa.array(np.arange(len(rows))))


def _pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of documents; columns after id and text travel along as an Arrow table."""
    ids, texts, carried, size = [], [], [], 0

    def row() -> pa.RecordBatch:
        data = np.concatenate(texts)
        return pa.RecordBatch.from_pylist([{
            "ids": _pack(np.array(ids, np.int64)), "texts": _pack(data), "n_bytes": len(data),
            "offsets": _pack(np.cumsum([0, *map(len, texts)]).astype(np.int64)),
            "carried": _pack_table(pa.Table.from_batches(carried)) if carried else None,
        }], pa.schema([
            ("ids", pa.binary()), ("texts", pa.binary()), ("n_bytes", pa.int64()), ("offsets", pa.binary()), ("carried", pa.binary())]))

    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        others = batch.select(batch.schema.names[2:]) if batch.num_columns > 2 else None
        taken = 0  # documents of this batch whose other columns are in a chunk already
        for at, (doc_id, begin, end) in enumerate(zip(batch.column(0).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist())):
            if ids and size + end - begin > CHUNK_BYTES:
                if others is not None:
                    carried.append(_copied(others.slice(taken, at - taken)))
                    taken = at
                yield row()
                ids, texts, carried, size = [], [], [], 0
            ids.append(_NO_ID if doc_id is None else doc_id)
            texts.append(data[begin:end].copy())
            size += end - begin
        if others is not None:
            carried.append(_copied(others.slice(taken)))
    if ids:
        yield row()


def _dealt(keys: np.ndarray, parts: int) -> Iterator[tuple[int, int, int]]:
    """Part number and range of each run of the sorted ``keys``."""
    borders = np.searchsorted(keys, (np.arange(1, parts, dtype=np.float64) * (2.0**48 / parts)).astype(np.uint64))
    borders = [0, *borders.tolist(), len(keys)]
    for part, (a, b) in enumerate(zip(borders, borders[1:])):
        if a < b:
            yield part, a, b


def _rows(rows: list[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


_QUESTION = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("body", pa.binary())])


def _ask_triggers(width: int, parts: int):
    """Each chunk's distinct trigger keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                chunk = _Chunk(row)
                keys = np.unique(phrases(chunk.data, chunk.offsets, width)[3])
                yield from _rows([
                    {"part": part, "chunk": row["chunk"], "body": _pack(np.diff(keys[a:b], prepend=np.uint64(0)))}
                    for part, a, b in _dealt(keys, parts)
                ], _QUESTION)

    return run


def _answer_triggers(group: pa.Table) -> pa.Table:
    """One bit for each key asked about: whether another chunk has it."""
    asked = [np.cumsum(_unpack(b.as_py(), np.uint64), dtype=np.uint64) for b in group["body"]]
    keys = np.sort(np.concatenate(asked))
    shared = np.unique(keys[1:][keys[1:] == keys[:-1]])
    answers = [np.packbits(np.isin(a, shared, assume_unique=True)).tobytes() for a in asked]
    return pa.table({"chunk": group["chunk"], "part": group["part"], "body": pa.array(answers, pa.binary())})


def _in_order(answers: list[dict] | None) -> list[bytes]:
    return [a["body"] for a in sorted(answers or [], key=lambda a: a["part"])]


def _ask_phrases(width: int, parts: int):
    """Each chunk's distinct phrases under shared triggers; and, as part -1, where in the chunk they lie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                chunk = _Chunk(row)
                first, count, lead, key = phrases(chunk.data, chunk.offsets, width)
                doc = chunk.ids[np.searchsorted(chunk.offsets, first, "right") - 1]
                keys, at = np.unique(key, return_inverse=True)
                known = np.zeros(len(keys), bool)
                for (_, a, b), bits in zip(_dealt(keys, parts), _in_order(row["answers"])):
                    known[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
                order = np.lexsort((doc, at))
                known[at[order][1:][(at[order][1:] == at[order][:-1]) & (doc[order][1:] != doc[order][:-1])]] = True
                use = np.flatnonzero(known[at])
                first, count, lead, key, doc = (x[use] for x in (first, count, lead, key, doc))
                text, same = _phrase_rows(chunk.data, first, count, lead, key, width)
                order = np.lexsort((doc, same, key))  # by key, so that each part's share is one run
                fresh = np.ones(len(order), bool)
                fresh[1:] = (same[order][1:] != same[order][:-1]) | (key[order][1:] != key[order][:-1])
                entry = np.zeros(len(order), np.int64)
                entry[order] = np.cumsum(fresh) - 1
                one = order[fresh]
                rows = [{"part": -1, "chunk": row["chunk"], "body": b"".join(
                    len(p).to_bytes(8, "little") + p for p in map(_pack, (
                        first, count.astype(np.uint8), entry.astype(np.uint32), (doc > doc[one][entry]).astype(np.uint8)))
                )}]
                for part, a, b in _dealt(key[one], parts):
                    k = one[a:b]
                    rows.append({"part": part, "chunk": row["chunk"], "body": b"".join(
                        len(p).to_bytes(8, "little") + p for p in map(_pack, (
                            key[k], doc[k], count[k].astype(np.uint8), lead[k].astype(np.uint8), text[k]))
                    )})
                yield from _rows(rows, _QUESTION)

    return run


def _phrase_rows(data, first, count, lead, key, width) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each phrase in a row padded with zeros, and a hash of it all."""
    size = -(-(2 * width - GRAM) // 8) * 8
    text = np.zeros((len(first), size), np.uint8)
    padded = np.concatenate([data, np.zeros(size, np.uint8)])
    for a in range(0, len(first), 50_000):
        at = slice(a, a + 50_000)
        text[at] = padded[first[at, None] + np.arange(size)] * (np.arange(size) < (count[at, None] + width - 1))
    return text, _phrase_hashes(text, count, lead, key)


def _phrase_hashes(text, count, lead, key) -> np.ndarray:
    same = mix(key + (count.astype(np.uint64) << np.uint64(48)) + (lead.astype(np.uint64) << np.uint64(56)))
    for column in text.view(np.uint64).T:
        same = mix(same + column * _BASE)
    return same


def _split(body: bytes) -> list[bytes]:
    out, at = [], 0
    while at < len(body):
        size = int.from_bytes(body[at : at + 8], "little")
        out.append(body[at + 8 : at + 8 + size])
        at += 8 + size
    return out


def _answer_phrases(width: int):
    """For each phrase asked about, a word whose bit j says: a smaller document has the string at j."""
    size = -(-(2 * width - GRAM) // 8) * 8
    most = width - GRAM + 1
    up = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, _BASE)]))
    down = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, np.uint64(pow(int(_BASE), -1, 1 << 64)))]))

    def first_documents(key, doc, count, lead, text) -> np.ndarray:
        """Smallest document with each string of the given distinct phrases."""
        sums = np.zeros((len(key), size + 1), np.uint64)
        np.cumsum(BYTE_VALUES[text] * up[:size], axis=1, out=sums[:, 1:])
        j = np.arange(most)
        strings = (sums[:, j + width] - sums[:, j]) * down[j]
        strings = mix(strings + mix(key)[:, None] + (lead[:, None].astype(np.int64) - j).astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
        used = j < count[:, None]
        flat, owner = strings[used], np.repeat(doc, count)
        order = np.argsort(flat, kind="stable")
        new = np.ones(len(flat), bool)
        new[1:] = flat[order][1:] != flat[order][:-1]
        least = np.minimum.reduceat(owner[order], np.flatnonzero(new))
        out = np.full(strings.shape, _NO_ID, np.int64)
        found = np.empty(len(flat), np.int64)
        found[order] = least[np.cumsum(new) - 1]
        out[used] = found
        return out

    def run(group: pa.Table) -> pa.Table:
        asked = [_split(b.as_py()) for b in group["body"]]
        key, doc, count, lead = (
            np.concatenate([_unpack(a[i], t) for a in asked]) for i, t in enumerate((np.uint64, np.int64, np.uint8, np.uint8))
        )
        text = np.concatenate([_unpack(a[4], np.uint8, size) for a in asked])
        order = np.argsort(key, kind="stable")
        answer = np.zeros(len(key), np.uint64)
        a = 0
        while a < len(order):
            b = min(a + 40_000, len(order))  # whole keys at a time
            b = int(np.searchsorted(key[order], key[order[b - 1]], "right"))
            at = order[a:b]
            same = _phrase_hashes(text[at], count[at], lead[at], key[at])
            by = np.lexsort((doc[at], same))
            fresh = np.ones(len(by), bool)
            fresh[1:] = same[by][1:] != same[by][:-1]
            one, entry = at[by[fresh]], np.empty(len(at), np.int64)
            entry[by] = np.cumsum(fresh) - 1
            earliest = first_documents(key[one], doc[one], count[one], lead[one], text[one])
            bits = earliest[entry] < doc[at][:, None]
            answer[at] = (bits * (np.uint64(1) << np.arange(most, dtype=np.uint64))).sum(1, dtype=np.uint64)
            a = b
        ends = np.cumsum([len(_unpack(x[2], np.uint8)) for x in asked])
        answers = [_pack(x) for x in np.split(answer, ends[:-1])]
        return pa.table({"chunk": group["chunk"], "part": group["part"], "body": pa.array(answers, pa.binary())})

    return run


_OUT = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary()),
])


def _cut(width: int):
    """Each document with its removed spans, the bytes that are left and the columns it carried."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                chunk = _Chunk(row)
                first, count, entry, later = (
                    _unpack(p, t) for p, t in zip(_split(row["places"]), (np.int64, np.uint8, np.uint32, np.uint8))
                )
                bits = np.concatenate([np.zeros(0, np.uint64), *(_unpack(b, np.uint64) for b in _in_order(row["answers"]))])
                word = np.where(later == 1, np.uint64(2**64 - 1), bits[entry]) if len(entry) else np.zeros(0, np.uint64)
                delta = np.zeros(len(chunk.data) + 1, np.int32)
                for j in range(width - GRAM + 1):
                    at = first[(j < count) & ((word >> np.uint64(j)) & np.uint64(1) == 1)] + j
                    delta[at] += 1
                    delta[at + width] -= 1
                gone = np.cumsum(delta[:-1]) > 0
                docs = []
                for doc_id, a, b in zip(chunk.ids.tolist(), chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist()):
                    text, mask = chunk.data[a:b], gone[a:b]
                    if mask.any():
                        edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).view(np.int8)))
                        spans = [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()]
                        text = text[~mask]
                    else:
                        spans = []
                    docs.append({"doc_id": None if doc_id == _NO_ID else doc_id, "n_bytes": b - a, "spans": spans, "kept": text.tobytes()})
                for out in _rows(docs, _OUT):
                    if row["carried"] is not None:
                        others = pa.ipc.open_stream(row["carried"]).read_all().combine_chunks().to_batches()[0]
                        out = pa.RecordBatch.from_arrays([*out.columns, *others.columns], [*_OUT.names, *others.schema.names])
                    yield out

    return run


def cut_repeated_passages(
    docs: DataFrame, width: int = 50, work: Workspace | None = None, carry: str | None = None
) -> DataFrame:
    """Documents without the bytes that lie in a string of ``width`` bytes which a smaller ``doc_id`` also has.

    ``docs`` needs ``doc_id`` and ``text``; of the other columns only ``carry`` (a struct for several) comes back,
    so that nothing has to be joined to the texts afterwards. Strings are compared as UTF-8 bytes on
    the whole input, overlaps count, and none crosses from one document to another. Returns one row per row:
    ``doc_id``, ``n_bytes``, ``spans`` (removed byte ranges, start and end) and ``kept`` (the bytes left, as
    binary, since a span can end inside a character).

    Null and empty texts come back empty. Rows that share a ``doc_id`` never cut one another; rows without one
    count as later than all others. ``width`` must lie between 20 and 83.
    """
    if not GRAM <= width <= GRAM + 63:
        raise ValueError("width must lie between 20 and 83")
    work = work or Workspace(docs.sparkSession, "repeated-passages", free_shuffles=True)
    columns = [F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")]
    result = StructType.fromDDL("doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")
    if carry is not None:
        columns.append(F.col(carry))
        result.add(docs.schema[carry])
    packed = docs.select(*columns).mapInArrow(
        _pack_documents, "ids binary, texts binary, n_bytes bigint, offsets binary, carried binary"
    )
    chunks = work.save(packed.withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    total = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    parts = min(_MOST_PARTS, max(12, total // _PARTS_BYTES))
    answer = "chunk bigint, part int, body binary"

    def by_chunk(answers: DataFrame) -> DataFrame:
        return answers.groupBy("chunk").agg(F.collect_list(F.struct("part", "body")).alias("answers"))

    question = "part int, chunk bigint, body binary"
    triggers = chunks.mapInArrow(_ask_triggers(width, parts), question)
    shared = work.save(triggers.repartitionById(parts, "part").groupBy("part").applyInArrow(_answer_triggers, answer), "shared")
    asked = work.save(
        chunks.join(by_chunk(shared), "chunk", "left").mapInArrow(_ask_phrases(width, parts), question), "phrases"
    )
    work.drop(shared)
    first = work.save(
        asked.filter("part >= 0").repartitionById(parts, "part").groupBy("part").applyInArrow(_answer_phrases(width), answer),
        "first",
    )
    places = work.save(asked.filter("part = -1").select("chunk", F.col("body").alias("places")), "places")
    work.drop(asked)
    ready = chunks.join(places, "chunk").join(by_chunk(first), "chunk", "left")
    return ready.mapInArrow(_cut(width), result)
