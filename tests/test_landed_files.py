"""Landed files and responses: made-up texts in several encodings and shapes, whole and broken."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

from terrahex.sources import elevation, files, stations


def test_decode_bytes_picks_the_encoding():
    text = "地点,値\n東京,1\n"
    assert files.decode_bytes(text.encode("utf-8")) == (text, "utf-8")
    assert files.decode_bytes(text.encode("cp932")) == (text, "cp932")
    assert files.decode_bytes(text.encode("utf-16")) == (text, "utf-16")
    assert files.decode_bytes(b"\xef\xbb\xbf" + text.encode("utf-8")) == (text, "utf-8-sig")


def test_quotes_and_line_breaks_survive_in_all_encodings(spark):
    text = 'value,location_name,x\r\n1.5,"札幌, ""北""\r\n駅 ",a\r\n\r\n,那覇,b\r\nbad,,c\r\n'
    rows = [(i, text.encode(e)) for i, e in enumerate(("utf-8", "utf-8-sig", "shift_jis", "cp932", "utf-16"))] + [(8, b""), (9, None)]
    schema = T.StructType([T.StructField("location_name", T.StringType()), T.StructField("value", T.DoubleType()), T.StructField("absent", T.LongType())])
    got = files.read_mixed_encoding(spark.createDataFrame(rows, "file_id long, content binary"), schema).collect()
    for i in range(5):
        assert {tuple(r)[:3] for r in got if r.file_id == i} == {('札幌, "北"\r\n駅 ', 1.5, None), ("那覇", None, None), (None, None, None)}
    assert len(got) == 15


def test_stations_of_all_lists_are_merged(spark):
    lists = [
        (1, "a.csv", "csv", '観測地点ID,地点名,緯度,経度,id\r\n,"橋, 上り",35.5,139.5,7\r\n8,N/A,0,0,8\r\n9,西,N/A,135,9\r\n'),
        (2, "b.json", "json", json.dumps([{"id": 7, "name": None, "lat": 35.1, "lng": 139.1}, {"code": "10", "latitude": "34.0", "lon": 135.0}])),
        (3, "c.json", "json", json.dumps({"locations": [{"Station_ID": "8", "station_name": "東", "lat": 35.0, "lon": 139.0}]})),
        (4, "c.json", "json", json.dumps({"locations": [{"Station_ID": "8", "station_name": "東", "lat": 35.0, "lon": 139.0}]})),
        (5, "d.json", "json", '{"point_id": "11", "name": "x", "lat": 1.0, "lon": 2.0}'),
        (6, "e.json", "json", '{"stations": [{"point_id": "12", "lat": 1.0, "lon": 2'),
        (7, "f.csv", "csv", ""),
    ]
    got = {tuple(r) for r in stations.merge_stations(spark.createDataFrame(lists, "file_id long, file_name string, format string, body string")).collect()}
    assert got == {("7", "橋, 上り", 35.5, 139.5, 2), ("10", None, 34.0, 135.0, 1), ("8", "東", 35.0, 139.0, 1), ("11", "x", 1.0, 2.0, 1)}


def test_lookup_pairing_by_position(spark):
    lookups = spark.createDataFrame([
        (1, "JP", 0.01, [35.0, 35.01, 35.02], [139.0, 139.0, 139.0], '{"results":[{"elevation":12.5},{"elevation":null},{}]}'),
        (2, "JP", 0.01, [36.0], [139.0], None),
        (3, "KR", 0.02, [37.0, 37.02], [127.0, 127.0], '{"results":[{"elevation":40.0}]}'),
        (4, "KR", 0.02, [38.0], [127.0], '{"results":[{"elevation":40.0}'),
    ], "lookup_id long, country string, grid_resolution_deg double, latitudes array<double>, longitudes array<double>, body string")
    got = {(r.lookup_id, r.position): r for r in elevation.pair_lookups(lookups).collect()}
    assert len(got) == 7
    assert {k: r.elevation_m for k, r in got.items() if r.elevation_m is not None} == {(1, 0): 12.5}
    assert got[3, 1].grid_resolution_km == 0.02 * 111 and got[1, 2].latitude == 35.02
