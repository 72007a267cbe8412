"""Streaming jobs stay exactly-once across restarts and end equal to their batch answers."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rows import rows_of
from terrahex.operators import air
from terrahex.streaming import air as air_stream


class _Chunk:
    """A slice of an Arrow table that is written (landed) when the test says so."""

    def __init__(self, table):
        self.table = table

    def to_parquet(self, path):
        pq.write_table(self.table, path)


def _land(table, folder: str, parts: int) -> list[tuple[str, _Chunk]]:
    """Splits an Arrow table in row order into ``parts`` (path, chunk) pairs; NULL and NaN stay distinct."""
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    return [(os.path.join(folder, f"part-{i:03d}.parquet"), _Chunk(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)))
            for i in range(parts)]


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="terrahex-stream-")


def _air_frames(spark, data_dir):
    path = f"{data_dir}/odd/air_readings.parquet"
    return spark.read.parquet(path), pq.read_table(path).sort_by("fetched_at")


def test_air_ingest_survives_restart(spark, data_dir, run_dir):
    src, pdf = _air_frames(spark, data_dir)
    landing = f"{run_dir}/landing"
    files = _land(pdf, landing, 3)
    for path, chunk in files[:2]:
        chunk.to_parquet(path)
    schema = src.schema
    for q in air_stream.start_air_ingest(air_stream.landed_readings(spark, landing, schema, files_per_batch=1),
                                         f"{run_dir}/table", f"{run_dir}/quarantine", f"{run_dir}/ckpt"):
        q.awaitTermination()
    files[2][1].to_parquet(files[2][0])
    # Restart on the same checkpoint: only the new file is processed.
    for q in air_stream.start_air_ingest(air_stream.landed_readings(spark, landing, schema, files_per_batch=1),
                                         f"{run_dir}/table", f"{run_dir}/quarantine", f"{run_dir}/ckpt"):
        q.awaitTermination()
    cols = [c for c in air.AIR_COLUMNS if c != "fetched_at"]
    got = spark.read.parquet(f"{run_dir}/table").select(*cols)
    want = air_stream.ingest_valid(src).select(*cols)
    assert rows_of(got) == rows_of(want)
    rejected = spark.read.parquet(f"{run_dir}/quarantine")
    assert rejected.count() + want.count() == src.count()


def test_air_dedup_across_batches_and_restart(spark, data_dir, run_dir):
    src, pdf = _air_frames(spark, data_dir)
    landing = f"{run_dir}/landing"
    files = _land(pdf, landing, 4)
    for path, chunk in files[:3]:
        chunk.to_parquet(path)
    cand, ckpt = f"{run_dir}/candidates", f"{run_dir}/ckpt"
    air_stream.start_air_dedup(air_stream.landed_readings(spark, landing, src.schema, files_per_batch=1), cand, ckpt).awaitTermination()
    files[3][1].to_parquet(files[3][0])
    air_stream.start_air_dedup(air_stream.landed_readings(spark, landing, src.schema, files_per_batch=1), cand, ckpt).awaitTermination()
    got = air_stream.deduplicated(spark, cand)
    want = air.dedup_readings(src).select(*got.columns)
    assert rows_of(got) == rows_of(want)


def test_readings_too_late_for_final_times_are_dropped(spark, run_dir):
    import datetime as dt

    def reading(day, value, fetched):
        return (dt.datetime(2024, 1, 1) + dt.timedelta(days=day), value, 1, 2, "place", None, "JP", 35.0, 139.0, "pm25", "ugm3", dt.datetime(2024, 3, fetched))

    names = ["datetime timestamp", "value double", "sensor_id long", "location_id long", "location_name string", "city string", "country string",
             "latitude double", "longitude double", "parameter string", "unit string", "fetched_at timestamp"]
    landing = f"{run_dir}/landing"
    for batch in ([reading(0, 1.0, 2), reading(5, 2.0, 2)], [reading(5, 9.0, 1), reading(33, 3.0, 3)], [reading(0, 7.0, 1), reading(5, 8.0, 4), reading(34, 4.0, 4)]):
        rows = spark.createDataFrame(batch, ", ".join(names)).coalesce(1)
        rows.write.mode("append").parquet(landing)
        air_stream.start_air_dedup(air_stream.landed_readings(spark, landing, rows.schema), f"{run_dir}/table", f"{run_dir}/ckpt").awaitTermination()
    got = {((r.datetime - dt.datetime(2024, 1, 1)).days, r.value) for r in air_stream.deduplicated(spark, f"{run_dir}/table").collect()}
    # The third batch's reading of day 0 would have been better, but that day was final.
    assert got == {(0, 1.0), (5, 9.0), (33, 3.0), (34, 4.0)}
    assert [r.value for r in spark.read.parquet(f"{run_dir}/table/final").collect()] == [1.0]
