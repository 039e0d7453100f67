"""Neighbours, merged entries, differences between sources and the type mix, against plain Python."""

import math
import random
from collections import Counter

from tapline.entrypoints.directory_reports import lake_dashboard_refresh
from tapline.operators.comparison import record_differences
from tapline.operators.nearest import nearest_places
from tapline.plans.lake import Lake
from tapline.spec import BREWERIES

PLACES = "id string, latitude double, longitude double"


def _km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_places_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(1)
    places = {f"far{i}": (round(draw.uniform(-90, 90), 2), round(draw.uniform(-180, 180), 2)) for i in range(30)}
    places |= {f"town{i}": (50 + draw.random() / 1000, 8 + draw.random() / 1000) for i in range(60)}
    places |= {"a": (10.0, 180.0), "b": (10.0, -180.0), "c": (10.0, -179.99), "n": (90.0, 5.0), "m": (90.0, -77.0),
               "x": (0.0, 0.0), "y": (-0.0, -0.0), "z": (0.0, 0.0)}
    rows = [(i, *at) for i, at in places.items()] + [("none", None, 1.0), (None, 1.0, 1.0)]
    got = {r.id: (r.nearest_id, r.distance_km) for r in nearest_places(spark.createDataFrame(rows, PLACES)).collect()}
    assert got.keys() == places.keys()
    for i, at in places.items():
        km, nearest = min((round(_km(at, other), 9), j) for j, other in places.items() if j != i)
        assert got[i][0] == nearest and abs(got[i][1] - km) < 1e-6
    alone = nearest_places(spark.createDataFrame(rows[:1], PLACES)).collect()
    assert [(r.nearest_id, r.distance_km) for r in alone] == [(None, None)]


def _records(spark, rows):
    schema = ", ".join(f"{c} string" for c in BREWERIES.fields)
    return spark.createDataFrame([tuple(r.get(c) for c in BREWERIES.fields) for r in rows], schema)


def test_equal_records_pair_off_one_to_one(spark):
    def side(*names):
        rows = _records(spark, [{"id": i, "name": n} for i, n in names])
        return rows.selectExpr("date'2026-01-01' AS run_date", "'f' AS feed", "*")

    left, right = side(("a", "x"), ("a", "x"), ("b", "x"), (None, "y")), side(("a", "x"), ("a", "z"), ("b", "x"), (None, "y"), (None, None))
    got = {r.id: (r.l_rows, r.r_rows, r.common) for r in record_differences(left, right, ("l_rows", "r_rows")).collect()}
    assert got == {"a": (2, 2, 1), None: (1, 2, 1)}
    swapped = {r.id: (r.r_rows, r.l_rows, r.common) for r in record_differences(right, left, ("l_rows", "r_rows")).collect()}
    assert swapped == got


def test_a_dashboard_reads_stored_run_dates(spark, data_dir, run_dir, monkeypatch):
    from tapline.plans import jobs

    lake, tables = Lake(run_dir("dashboard-lake")), f"{data_dir}/sf0.001"
    rows = sorted(map(str, lake_dashboard_refresh(spark, tables, lake).collect()))
    monkeypatch.setattr(jobs, "write_snapshot", None)
    again = lake_dashboard_refresh(spark, tables, lake).collect()
    assert sorted(map(str, again)) == rows
    shares, totals = Counter(), Counter()
    for r in again:
        shares[r.run_date, r.level, r.country, r.state] += r.share
        totals[r.run_date, r.level] += r.brewery_count
    assert all(abs(s - 1) < 1e-9 for s in shares.values())
    assert all(totals[day, "state"] == totals[day, "country"] == n for (day, level), n in totals.items() if level == "total")
