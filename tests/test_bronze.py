from landed_frames import lines_frame
from pyspark.sql import functions as F

from tapline.sources.bronze import (
    current_landing,
    discovered_schema,
    json_scan,
    landing_report,
    malformed_lines,
    undeclared_keys,
)

# Landings made up for the test: shard s1 of 2026-01-02 is landed twice; the
# second landing arrives first in time order but is older, so it is superseded.
LANDINGS = [
    ("2026-01-02", "s1", 10, 1, {"id": "a", "name": "Old"}, "2026-01-02 03:00:00"),
    ("2026-01-02", "s1", 11, 1, {"id": "a", "name": "New"}, "2026-01-04 09:00:00"),
    ("2026-01-02", "s1", 11, 2, "   ", "2026-01-04 09:00:00"),
    ("2026-01-02", "s1", 12, 1, {"id": "a", "name": "Older retry"}, "2026-01-03 01:00:00"),
    ("2026-01-03", "s1", 13, 1, {"id": "b", "latitude": 45.5, "Name": "x", "rating": 4}, "2026-01-03 02:00:00"),
    ("2026-01-03", "s1", 13, 2, '{"id":"c"},', "2026-01-03 02:00:00"),
    ("2026-01-03", "s1", 13, 3, '"message"', "2026-01-03 02:00:00"),
    ("2026-01-03", "s1", 13, 4, '{"message":"Too Many Requests"}', "2026-01-03 02:00:00"),
    ("2026-01-03", "s1", 13, 5, "[", "2026-01-03 02:00:00"),
]


def test_current_landing_prefers_latest_landed(spark):
    lines = lines_frame(spark, LANDINGS)
    got = sorted((r.run_date.isoformat(), r.fetch_id, r.line_no) for r in current_landing(lines).collect())
    assert got == [("2026-01-02", 11, 1), ("2026-01-02", 11, 2)] + [("2026-01-03", 13, n) for n in range(1, 6)]


def test_json_scan_rows_and_values(spark):
    scan = json_scan(current_landing(lines_frame(spark, LANDINGS))).orderBy("run_date", "line_no").collect()
    assert [(r.run_date.isoformat(), r.line_no) for r in scan] == [("2026-01-02", 1)] + [
        ("2026-01-03", n) for n in range(1, 6)
    ]
    first, b = scan[0], scan[1]
    assert first.name == "New"
    assert b.id == "b" and b.latitude == "45.5" and b.name is None
    # Cut-short, trailing-comma, non-object and bracket lines keep an all-NULL row.
    for row in scan[2:]:
        assert all(row[c] is None for c in ("id", "name", "latitude", "country"))


def test_quarantine_reasons(spark):
    bad = malformed_lines(current_landing(lines_frame(spark, LANDINGS))).collect()
    got = sorted((r.line_no, r.reason) for r in bad)
    assert got == [(2, "not_json"), (3, "not_object"), (4, "no_declared_key"), (5, "not_json")]


def test_landing_report(spark):
    report = {r.fetch_id: r for r in landing_report(lines_frame(spark, LANDINGS)).collect()}
    assert report[11].current and not report[10].current and not report[12].current
    assert report[11].late and report[11].lines == 2
    assert abs(report[11].delay_hours - 57.0) < 1e-9
    assert not report[13].late and abs(report[13].delay_hours - 2.0) < 1e-9


def test_schema_discovery_types(spark):
    # Records made up for the test, one key per kind of JSON value.
    lines = lines_frame(spark, [
        ("2026-01-01", "s", 1, 1, '{"i":1,"f":1.5,"m":1,"s":"x","b":true,"a":[1],"o":{"k":1},"n":null}', "2026-01-01 01:00:00"),
        ("2026-01-01", "s", 1, 2, '{"i":2,"f":2,"m":"two","s":"y","n":null,"Name":"q"}', "2026-01-01 01:00:00"),
        ("2026-01-01", "s", 1, 3, "not json", "2026-01-01 01:00:00"),
    ])
    got = {r.column_name: (r.data_type, r.records) for r in discovered_schema(lines).collect()}
    assert got == {
        "i": ("bigint", 2), "f": ("double", 2), "m": ("string", 2), "s": ("string", 2), "b": ("boolean", 1),
        "a": ("array", 1), "o": ("struct", 1), "n": ("string", 2), "Name": ("string", 1),
    }


def test_undeclared_keys(spark):
    lines = current_landing(lines_frame(spark, LANDINGS))
    got = {(r.run_date.isoformat(), r.key_name): (r.records, r.share) for r in undeclared_keys(lines).collect()}
    # 2026-01-03 has two object lines: the record and the error object.
    assert got == {
        ("2026-01-03", "Name"): (1, 0.5),
        ("2026-01-03", "rating"): (1, 0.5),
        ("2026-01-03", "message"): (1, 0.5),
    }
    assert lines.filter(F.col("run_date") == "2026-01-02").count() == 2


def test_coordinate_numbers_keep_their_text(spark):
    # Records made up for the test: coordinates as bare JSON numbers in several spellings.
    lines = lines_frame(spark, [
        ("2026-01-05", "s", 1, 1, '{"id":"a","latitude":45.50,"longitude":1.425e1}', "2026-01-05 01:00:00"),
        ("2026-01-05", "s", 1, 2, '{"id":"b","latitude":"45.50","longitude":-0.0}', "2026-01-05 01:00:00"),
        ("2026-01-05", "s", 1, 3, '{"id":"c","name":"x \\"latitude\\": 9","latitude":9.10}', "2026-01-05 01:00:00"),
        ("2026-01-05", "s", 1, 4, '{"id":"d","social":{"latitude":1.50},"latitude":1.5}', "2026-01-05 01:00:00"),
        ("2026-01-05", "s", 1, 5, '{"id":"e","latitude":1E+2 ,"longitude":12}', "2026-01-05 01:00:00"),
    ])
    got = {r.id: (r.latitude, r.longitude) for r in json_scan(lines).collect()}
    assert got == {"a": ("45.50", "1.425e1"), "b": ("45.50", "-0.0"), "c": ("9.10", None), "d": ("1.5", None),
                   "e": ("1E+2", "12")}
