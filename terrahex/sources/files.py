"""CSV files as landed, one row per file, whose text encodings differ.

A file is decoded and split into records in one piece, with Python's own CSV reader, so quoted commas, quotes and line breaks
survive in any encoding.  Values are cast to their types by Spark.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Byte order marks and what they stand for.
MARKS = {b"\xef\xbb\xbf": "utf-8-sig", b"\xff\xfe": "utf-16", b"\xfe\xff": "utf-16"}
#: Encodings of files without a mark, the first that fits the whole file. CP932 includes Shift-JIS, and Latin-1 fits any.
ENCODINGS = ("utf-8", "cp932", "latin-1")
#: Records that are handed to Spark at once.
RECORDS = 10_000


def decode_bytes(raw: bytes) -> tuple[str, str]:
    """A file's text and encoding."""
    for mark, encoding in MARKS.items():
        if raw.startswith(mark):
            return raw.decode(encoding, errors="replace"), encoding
    for encoding in ENCODINGS:
        try:
            return raw.decode(encoding), encoding
        except UnicodeDecodeError:
            pass
    raise AssertionError("latin-1 fits any bytes")


def records(text: str) -> Iterator[dict[str, str]]:
    """The records of a CSV text by the names in its first line; blank lines are none, and empty values are left out."""
    csv.field_size_limit(1 << 30)
    rows = csv.reader(io.StringIO(text, newline=""))
    names = [n.strip() for n in next(rows, [])]
    for row in rows:
        if row:
            yield {n: v for n, v in zip(names, row) if v != ""}


def _read(columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, encoding = decode_bytes(batch.column(1)[i].as_py() or b"")
                found = list(records(text))
                for at in range(0, len(found), RECORDS):
                    part = found[at : at + RECORDS]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column(0)[i].as_py()] * len(part), pa.int64()), pa.array([encoding] * len(part)),
                         *(pa.array([r.get(c) for r in part], pa.string()) for c in columns)],
                        names=["file_id", "encoding", *(f"c{k}" for k in range(len(columns)))])

    return run


def read_mixed_encoding(files: DataFrame, schema: T.StructType) -> DataFrame:
    """The records of all files (``file_id``, ``content``) under ``schema``, with each one's ``file_id`` and ``encoding``.

    Columns are found by the names in a file's first line.  Columns that it lacks, empty values and values that don't fit
    their type are NULL.
    """
    texts = ", ".join(f"c{k} string" for k in range(len(schema)))
    rows = files.select("file_id", "content").mapInArrow(_read(schema.names), f"file_id long, encoding string, {texts}")
    typed = [F.col(f"c{k}").try_cast(f.dataType).alias(f.name) for k, f in enumerate(schema)]
    return rows.select(*typed, "file_id", "encoding")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(f, list(r.items())) for f, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for r in records(body or "")]
        yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in rows], pa.int64()), pa.array([r for _, r in rows], pa.map_(pa.string(), pa.string()))],
                                         names=["file_id", "record"])


def csv_records(files: DataFrame) -> DataFrame:
    """Each record of CSV texts (``file_id``, ``body``) as a map from field name to value, for files whose fields differ."""
    return files.select("file_id", "body").mapInArrow(_records, "file_id long, record map<string, string>")
