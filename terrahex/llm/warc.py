"""Writes web pages as WARC archives of bounded size, and reads them back.

Pages are dealt by ranges of ``page_id``; each task writes its range in order and starts a new file
when the compressed one is full.  Files have temporary names until all are written; then they get their final names and
a manifest lists them.  The same pages give the same files, byte for byte.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrahex.session import ensure_checkpoint_dir

#: About so many pages at most are looked at to cut the ids into ranges of equal size; all of them are written.
CUT_SAMPLE = 1 << 20
#: Of these pages, so many or more stand for a range.
LEAST_IN_RANGE = 16
#: Equal payloads of at least so many bytes are stored once.
LEAST_REVISIT = 100


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a page's record; a revisit has no payload, but its digest and length."""
    digest = hashlib.sha256(payload).hexdigest()
    name = lambda i: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'unnumbered:{url}:{digest}' if i is None else f'page:{i}')}>"
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name(page_id)), ("WARC-Date", date),
        ("WARC-Target-URI", " ".join((url or "urn:unknown").split())), ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload) if refers_to is None else 0)),
        ("X-Payload-Length", str(len(payload))),
    ]
    if page_id is not None:
        headers.append(("X-Page-ID", str(page_id)))
    if refers_to is not None:
        headers += [("WARC-Refers-To", name(refers_to)), ("X-Refers-To-Page-ID", str(refers_to)),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + (payload if refers_to is None else b"") + b"\r\n\r\n") + packer.flush()


class Record(NamedTuple):
    headers: dict[str, str]
    payload: bytes


def records(stream) -> Iterator[Record]:
    """Reads the records of an archive whose gzip members are one record each, holding one at a time."""
    left = b""
    while left or (left := stream.read(1 << 20)):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            parts.append(member.decompress(left))
            left = member.unused_data if member.eof else stream.read(1 << 20)
            if not left and not member.eof:
                raise EOFError("the archive ends within a record")
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield Record(headers, rest[: int(headers["Content-Length"])])


def _write(folder: str, limit: int, date: str):
    schema = pa.schema([("shard", pa.int32()), ("part", pa.int32()), ("temporary", pa.string()), ("records", pa.int64()),
                        ("bytes", pa.int64()), ("sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        out = name = shard = None
        page: object = ...
        part = n = size = 0
        known: dict[str, int] = {}  # the page that has a payload already, by digest, as far as the page at hand is concerned
        digest = hashlib.sha256()

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, (shard, part, name, n, size, digest.hexdigest())))], schema=schema)

        for batch in batches:
            for row in batch.to_pylist():
                if row["page_id"] != page:
                    page, known = row["page_id"], {}
                if row["first"] is not None:  # stands before the rows of the page that it is about
                    known[row["html"]] = row["first"]
                    continue
                if out and (row["shard"] != shard or size >= limit):
                    yield close()
                    part, out = (part + 1 if row["shard"] == shard else 0), None
                if not out:
                    shard, n, size, digest = row["shard"], 0, 0, hashlib.sha256()
                    name = f"temporary-{uuid.uuid4().hex}"
                    out = store.open_output_stream(f"{root}/{name}")
                payload, refers_to = (row["html"] or "").encode(), None
                if len(payload) >= LEAST_REVISIT:
                    own = hashlib.sha256(payload).hexdigest()
                    refers_to = known.get(own)
                    known.setdefault(own, page)  # a repeated row refers to the one before
                data = record(page, row["url"], payload, refers_to, date)
                out.write(data)
                digest.update(data)
                n, size = n + 1, size + len(data)
        if out:
            yield close()

    return run


def _range_of(cuts: list[int], page_id: Column) -> Column:
    """How many of the sorted ``cuts`` an id has reached, by binary search."""
    table = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>") if cuts else F.array().cast("array<bigint>")
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))] or [1]
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(F.try_element_at(table, at + step) <= page_id, at + step).otherwise(at))


def cut_ranges(pages: DataFrame, size: Column, limit_bytes: int) -> list[int]:
    """The ids at which new ranges begin, so that ranges have about equal bytes, wherever the ids lie.

    They come from the pages whose hashed id is small, so the same pages give the same ranges.
    """
    share = min(1.0, CUT_SAMPLE / max(1, pages.count()))
    few = pages.where("page_id is not null").where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
    few = few.groupBy("page_id").agg(F.sum(size + 200).alias("bytes")).toPandas().sort_values("page_id")
    if few.empty:
        return []
    ends = few["bytes"].to_numpy(float).cumsum()
    ranges = min(max(pages.sparkSession.sparkContext.defaultParallelism, int(ends[-1] / share // limit_bytes)), max(CUT_SAMPLE // LEAST_IN_RANGE, 1))
    of = np.minimum((ends - few["bytes"].to_numpy(float)) * ranges // ends[-1], ranges - 1)
    return few["page_id"].to_numpy()[1:][np.diff(of) > 0].tolist()


def write_archives(pages: DataFrame, folder: str, limit_bytes: int = 256 << 20, date: str = "2024-01-01T00:00:00Z") -> list[dict]:
    """Writes ``page_id``, ``url`` and ``html`` of all pages into the new folder ``folder`` and returns its manifest.

    ``folder`` is a URI that all machines reach.  A NULL ``html`` is an empty payload; a NULL ``url`` is noted as unknown.
    Among equal payloads of 100 bytes or more, the page with the smallest id is stored and the others refer to it.
    Of equal rows with one ``page_id``, all but one refer to that page itself.  Pages without a ``page_id`` are always stored, and read back without one.  A file ends with the record that fills it; no pages give no files.
    """
    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    cuts = cut_ranges(pages, size, limit_bytes)
    shards = len(cuts) + 1
    shard = F.when(F.col("page_id").isNull(), F.pmod(F.xxhash64("url", F.coalesce("html", F.lit(""))), F.lit(shards)).cast("int")).otherwise(_range_of(cuts, F.col("page_id")))

    large = pages.where(size >= LEAST_REVISIT).select("page_id", F.sha2("html", 256).alias("digest"))
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(firsts, "digest").where("page_id != first").select("page_id", F.lit(None).cast("string").alias("url"), F.col("digest").alias("html"), "first")
    rows = pages.withColumn("first", F.lit(None).cast("long")).union(revisits).withColumn("shard", shard)
    files = rows.repartitionById(shards, "shard").sortWithinPartitions("shard", "page_id", F.col("first").asc_nulls_last(), "url", "html").mapInArrow(
        _write(folder, limit_bytes, date), "shard int, part int, temporary string, records long, bytes long, sha256 string").collect()

    manifest = []
    for f in sorted(files):
        name = f"pages-{f.shard:05d}-{f.part:05d}.warc.gz"
        store.move(f"{root}/{f.temporary}", f"{root}/{name}")
        manifest.append({"file": name, "records": f.records, "bytes": f.bytes, "sha256": f.sha256})
    with store.open_output_stream(f"{root}/manifest.json") as out:
        out.write(json.dumps(manifest, indent=1).encode())
    return manifest


def _read(folder: str):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("html", pa.string())])

    def row(r: Record) -> dict:
        h, whole = r.headers, r.headers["WARC-Type"] == "response"
        if whole and f"sha256:{hashlib.sha256(r.payload).hexdigest()}" != h["WARC-Payload-Digest"]:
            raise ValueError(f"the payload of {h['WARC-Record-ID']} doesn't match its digest")
        return {"page_id": int(h["X-Page-ID"]) if "X-Page-ID" in h else None, "url": h["WARC-Target-URI"], "record_type": h["WARC-Type"],
                "refers_to": None if whole else int(h["X-Refers-To-Page-ID"]), "payload_bytes": int(h["X-Payload-Length"]),
                "payload_digest": h["WARC-Payload-Digest"].removeprefix("sha256:"), "html": r.payload.decode() if whole else None}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    rows = []
                    for r in records(stream):
                        rows.append(row(r))
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def read_archives(spark: SparkSession, folder: str, manifest: list[dict]) -> DataFrame:
    """One row per record of the files in a manifest; payloads are checked against their digests.  ``html`` is NULL for revisits."""
    files = spark.createDataFrame([(f["file"],) for f in manifest], "file string").repartition(max(1, len(manifest)), "file")
    return files.mapInArrow(_read(folder), "page_id long, url string, record_type string, refers_to long, "
                                           "payload_bytes long, payload_digest string, html string")


def round_trip(pages: DataFrame) -> DataFrame:
    """Writes ``pages`` into a new folder under the session's checkpoint folder and returns the records read back."""
    base = ensure_checkpoint_dir(pages.sparkSession)
    folder = f"{base if '://' in base or base.startswith('file:') else 'file://' + base}/archives-{uuid.uuid4().hex}"
    return read_archives(pages.sparkSession, folder, write_archives(pages, folder))
