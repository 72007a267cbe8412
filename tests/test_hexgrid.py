"""Hexagonal cell indexing: published example values, round trips, parents and disks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from terrahex.functions import hexgrid

#: The 12 base cells that are pentagons, as H3 lists them, at resolution 0.
CORNERS = np.array([1 << 59 | b << 45 | (1 << 45) - 1 for b in (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)])


def test_published_example_cell():
    # The example point and cell printed in the H3 library's own documentation.
    h = hexgrid.cells_of(np.array([37.769377]), np.array([-122.388903]), 9)
    assert hexgrid.to_text(h) == ["89283082e73ffff"]


def test_centre_maps_back_to_its_cell():
    rng = np.random.default_rng(7)
    lat = rng.uniform(-85, 85, 2000)
    lng = rng.uniform(-180, 180, 2000)
    cells = hexgrid.cells_of(lat, lng, 8)
    clat, clng = hexgrid.centres_of(cells)
    again = hexgrid.cells_of(clat, clng, 8)
    assert (again == cells).all()
    # A resolution-8 hexagon is under a kilometre across.
    assert np.max(np.abs(clat - lat)) < 0.01


def test_spark_columns_and_parent(spark):
    df = spark.createDataFrame([(35.6812, 139.7671), (34.6937, 135.5023), (None, 139.0)], "lat double, lng double")
    out = df.select(hexgrid.latlng_to_cell(F.col("lat"), F.col("lng"), 8).alias("c"))
    out = out.withColumn("p", hexgrid.parent_cell(F.col("c"), 8, 7)).collect()
    assert out[2]["c"] is None
    for r in out[:2]:
        assert len(r["c"]) == 15 and r["c"][1] == "8"
        assert r["p"][1] == "7"
    lat = np.array([35.6812, 34.6937])
    lng = np.array([139.7671, 135.5023])
    want = hexgrid.to_text(hexgrid.cells_of(lat, lng, 7))
    assert [r["p"] for r in out[:2]] == want


def test_disk_sizes(spark):
    cell = hexgrid.to_text(hexgrid.cells_of(np.array([35.6812]), np.array([139.7671]), 8))[0]
    df = spark.createDataFrame([(cell,)], "cell_id string")
    got = hexgrid.with_neighbors(df, "cell_id", k=2).collect()
    rings = sorted(r["ring"] for r in got)
    assert rings.count(1) == 6 and rings.count(2) == 12 and len(rings) == 18
    assert len({r["neighbor_id"] for r in got} | {cell}) == 19


def test_neighbours_meet_across_faces_and_corners():
    # Points on the line between two corners of a face lie where two faces meet.
    corners = hexgrid.centres_of(hexgrid.cells_of(*hexgrid.centres_of(CORNERS), 8))
    points = hexgrid._vectors(*np.radians(corners))
    along = np.linspace(0, 1, 41)[:, None]
    edges = [a * along + b * (1 - along) for i, a in enumerate(points) for b in points[:i] if a @ b > 0.4]
    assert len(edges) == 30
    edges = np.concatenate(edges)
    cells = np.unique(hexgrid.cells_of(*hexgrid._degrees(edges / np.linalg.norm(edges, axis=1)[:, None]), 8))
    pentagons = set(hexgrid.cells_of(*corners, 8).tolist())
    for cell, near in zip(cells.tolist(), hexgrid.neighbours_of(cells)):
        around = set(near.tolist()) - {cell}
        assert len(around) == (5 if cell in pentagons else 6)
        assert all(cell in back for back in hexgrid.neighbours_of(np.array(sorted(around))))
