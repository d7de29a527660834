"""WARC archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own so that it can be read by its byte range.
The capture index lists them by reversed-host URL key (``com,example,blog)/path``), sorted and cut into
compressed blocks. Beside each index file stands a sparse directory with the first key of every block.
A lookup searches the list of index files, then that file's directory, reads and unpacks one block, and
ends with the range read of the record itself.

Tasks write files of their own, under fresh names, through Arrow's file systems. Only files of tasks
that succeeded are listed, so a repeated task leaves nothing but an unlisted file behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.workspace import Workspace

BLOCK_LINES = 3000
_CAPTURES = "key string, page_id bigint, file string, offset bigint, length bigint"
_READ = (
    "page_id bigint, url string, record_type string, refers_to bigint,"
    " payload_digest string, payload_bytes bigint, payload binary"
)


@dataclass(frozen=True)
class Archive:
    """Where the archive lies, and the index files with the first ``(key, page_id)`` of each, in order."""

    folder: str
    index_files: tuple[tuple[tuple[str, int], str], ...]


def url_key(url: str) -> Column:
    """Sort key of a URL: host labels reversed, then port, path and query; no scheme or fragment."""
    text = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"#.*$|[\x00-\x20]", "")
    host = F.lower(F.regexp_extract(text, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?([^/?:]*)", 1))
    rest = F.regexp_replace(text, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?[^/?:]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``(page_id, sha1, refers_to)`` of the pages whose payload an earlier page (by id) has."""
    seen = pages.filter(F.octet_length("html") >= least_bytes).select("page_id", F.sha1(F.encode("html", "UTF-8")).alias("sha1"))
    first = seen.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    return seen.join(first.filter("refers_to < last"), "sha1").filter("page_id > refers_to").select("page_id", "sha1", "refers_to").distinct()


def _record(page_id, url, html: bytes, refers_to, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {''.join(c if c > ' ' else f'%{ord(c):02X}' for c in url or '')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Page-ID: {'' if page_id is None else page_id}",
        f"X-Payload-Length: {len(html)}",
        "Content-Type: application/http;msgtype=response",
    ]
    if refers_to is not None:
        fields += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"X-Refers-To-Page-ID: {refers_to}",
        ]
    block = head + html if refers_to is None else head
    return "\r\n".join([*fields, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        file, out, at = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if out is None:
                out = store.open_output_stream(f"{root}/{file}", compression=None)
            rows = []
            for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                packed = gzip.compress(
                    _record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date), 4
                )
                out.write(packed)
                rows.append((at, len(packed)))
                at += len(packed)
            offsets, lengths = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["page_id"], pa.array([file] * len(rows), pa.string()),
                 pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                ["key", "page_id", "file", "offset", "length"],
            )
        if out is not None:
            out.close()

    return run


def _indexer(folder: str, block_lines: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, out, at, lines, directory = f"index-{uuid.uuid4().hex}", None, 0, [], []

        def flush() -> int:
            packed = gzip.compress("\n".join(map(json.dumps, lines)).encode())
            out.write(packed)
            directory.append([lines[0][:2], at, len(packed)])
            lines.clear()
            return at + len(packed)

        for batch in batches:
            if out is None and len(batch):
                out = store.open_output_stream(f"{root}/{name}.gz", compression=None)
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(row)
                if len(lines) == block_lines:
                    at = flush()
        if out is None:
            return
        if lines:
            at = flush()
        out.close()
        with store.open_output_stream(f"{root}/{name}.json", compression=None) as side:
            side.write(json.dumps(directory).encode())
        key, page_id = directory[0][0]
        yield pa.RecordBatch.from_pydict({"key": [key], "page_id": pa.array([page_id], pa.int64()), "file": [name]})

    return run


def _filled(page_id: str = "page_id") -> Column:
    """Page ids for sorting, with null as the smallest."""
    return F.coalesce(page_id, F.lit(-(2**63)))


def write_archive(
    pages: DataFrame, least_revisit_bytes: int = 0, date: str = "2026-01-01T00:00:00Z", work: Workspace | None = None
) -> Archive:
    """Write ``pages`` (``page_id``, ``url``, ``html``; others ignored) and their index; null html is empty.

    Of pages with one payload of at least ``least_revisit_bytes``, that with the smallest id is a response
    and the later ones are revisits, which hold no payload. Rows that repeat the smallest id are responses
    too, as are pages without an id.
    """
    work = work or Workspace(pages.sparkSession, "web-archive")
    folder = work.path("archive")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    revisits = work.save(_revisits(pages, least_revisit_bytes), "revisits")
    rows = (
        pages.withColumn("sha1", F.sha1(F.encode("html", "UTF-8"))).join(revisits, ["page_id", "sha1"], "left")
        .select(url_key("url").alias("key"), "page_id", "url", "html", "refers_to")
    )
    captures = work.save(rows.mapInArrow(_writer(folder, date), _CAPTURES), "captures")
    ordered = captures.withColumn("page_id", _filled()).repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    files = work.save(ordered.mapInArrow(_indexer(folder, BLOCK_LINES), "key string, page_id bigint, file string"), "files")
    listed = sorted(((r.key, r.page_id), r.file) for r in files.collect())  # one row an index file
    work.drop(revisits, captures, files)
    return Archive(folder, tuple(listed))


class _Reader:
    """Looks captures up through the two levels of the index; the last directory and block stay unpacked."""

    def __init__(self, archive: Archive):
        self.store, self.root = fs.FileSystem.from_uri(archive.folder)
        self.firsts = [first for first, _ in archive.index_files]
        self.files = [file for _, file in archive.index_files]
        self.directory: tuple[str, list] = ("", [])
        self.block: tuple[tuple, list] = ((), [])
        self.open: dict[str, pa.NativeFile] = {}

    def range(self, file: str, offset: int, length: int) -> bytes:
        if file not in self.open:
            if len(self.open) >= 64:
                self.open.pop(next(iter(self.open))).close()
            self.open[file] = self.store.open_input_file(f"{self.root}/{file}")
        return self.open[file].read_at(length, offset)

    def captures(self, key: tuple[str, int]) -> Iterator[tuple]:
        """Index rows of ``key``; repeats of a key can go on in the next block or file."""
        at = max(0, bisect_right(self.firsts, key) - 1)
        while at > 0 and self.firsts[at] == key:
            at -= 1
        for file in self.files[at:]:
            if self.directory[0] != file:
                with self.store.open_input_file(f"{self.root}/{file}.json") as side:
                    self.directory = (file, [[tuple(first), o, n] for first, o, n in json.loads(side.read())])
            blocks = self.directory[1]
            if blocks[0][0] > key:
                return
            k = max(0, bisect_right(blocks, key, key=lambda b: b[0]) - 1)
            while k > 0 and blocks[k][0] == key:
                k -= 1
            for first, offset, length in blocks[k:]:
                if first > key:
                    return
                if self.block[0] != (file, offset):
                    lines = zlib.decompress(self.range(f"{file}.gz", offset, length), 31).decode().split("\n")
                    self.block = ((file, offset), [((r := json.loads(x))[0], r[1], *r[2:]) for x in lines])
                rows = self.block[1]
                i = bisect_right(rows, key, key=lambda r: r[:2])
                found = []
                while i > 0 and rows[i - 1][:2] == key:
                    i -= 1
                    found.append(rows[i])
                yield from found


def _parsed(packed: bytes) -> dict:
    head, _, block = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    number = lambda name: int(fields[name]) if fields.get(name) else None
    out = {
        "page_id": number("X-Page-ID"), "url": fields["WARC-Target-URI"] or None, "record_type": fields["WARC-Type"],
        "refers_to": number("X-Refers-To-Page-ID"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": number("X-Payload-Length"), "payload": None,
    }
    if out["record_type"] == "response":
        out["payload"] = payload = block.partition(b"\r\n\r\n")[2]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != out["payload_digest"]:
            raise ValueError(f"the payload of page {out['page_id']} does not match its digest")
    return out


def read_captures(archive: Archive, wanted: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the pages in ``wanted`` (``page_id`` and ``url``), found through the index.

    Every capture of a page comes back once, however often it is asked for; pages that the archive lacks
    give no row. Revisits have the digest and length of the payload they refer to, and no payload.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(archive)
        for batch in batches:
            rows = []
            for key in zip(batch["key"].to_pylist(), batch["page_id"].to_pylist()):
                for _, _, file, offset, length in reader.captures(key):
                    row = _parsed(reader.range(file, offset, length))
                    rows.append(row if payloads else row | {"payload": None})
                if len(rows) >= 500:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ])
    keys = wanted.select(url_key("url").alias("key"), _filled().alias("page_id")).distinct()
    return keys.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(run, _READ)
