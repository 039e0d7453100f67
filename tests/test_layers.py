"""Silver, gold, catalog and query behaviour on the nine edge-case records."""

import json

import pytest
from landed_frames import lines_frame
from pyspark.sql import functions as F

from tapline.operators import clean as cl
from tapline.plans import jobs
from tapline.plans.catalog import catalog_partitions, list_layer_tables, quote
from tapline.plans.lake import Lake, read_snapshot
from tapline.plans.query import as_text_records, export_delimited, read_delimited, run_sql
from tapline.sources.bronze import current_landing, json_scan
from tapline.spec import BREWERIES

RUN_DATE = "2024-01-31"
# Nine directory records made up for the test, each exercising an edge case.
EDGE_RECORDS = [
    {"id": "a1", "name": "Alder Works", "brewery_type": "micro", "country": "United States", "state": "Oregon",
     "city": "Bend", "address_1": "1 Mill Rd", "postal_code": "00501", "latitude": "44.05", "longitude": "-121.31"},
    {"id": "a2", "name": "Birch Hall", "brewery_type": "micro", "country": "United States", "state": "Oregon",
     "latitude": 45.5, "longitude": -122.25, "rating": 4},
    {"id": "a2", "name": "Birch Hall", "brewery_type": "micro", "country": "United States", "state": "Oregon"},
    {"id": "a3", "name": "Cedar Tap", "brewery_type": "brewpub", "country": "United States", "state": "Oregon",
     "latitude": "n/a", "longitude": ""},
    {"id": "a4", "name": "Dorf Keller", "brewery_type": "brewpub", "country": "Austria", "state": "Kärnten",
     "latitude": " 46.5 ", "longitude": "1.425e1"},
    {"id": "a5", "name": "Elm Yard", "brewery_type": " Micro ", "country": " United States", "state": None,
     "state_province": "Oregon"},
    {"id": "a6", "name": "Fir House", "brewery_type": "large", "country": "Ireland", "state": "", "latitude": "95",
     "longitude": "-6.25"},
    {"id": "a7", "name": "Gum Tree", "brewery_type": "large", "country": "Ireland", "state": None},
    {"id": None, "name": "Hazel Co", "brewery_type": None, "country": "Spain", "state": "Araba/Álava"},
]


def edge_lines(spark, records=EDGE_RECORDS):
    rows = [(RUN_DATE, "s1", 1, i + 1, r, "2024-01-31 03:00:00") for i, r in enumerate(records)]
    return lines_frame(spark, rows)


def gold_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def lake(run_dir):
    return Lake(run_dir("layers"))


def test_default_refresh_keeps_every_row(spark, lake):
    names = jobs.LayerNames(silver_db="t_silver", gold_db="t_gold", bronze_db="t_bronze")
    silver = jobs.transform(spark, lake, edge_lines(spark), RUN_DATE, names)
    assert silver.count() == 9
    assert "rating" not in silver.columns
    assert silver.filter(F.col("postal_code") == "00501").count() == 1
    lats = sorted(r.latitude for r in silver.filter(F.col("latitude").isNotNull()).collect())
    assert lats == [44.05, 45.5, 46.5, 95.0]
    gold = jobs.aggregate(spark, lake, names)
    assert gold_rows(gold) == gold_rows(spark.createDataFrame([
        ("micro", "United States", "Oregon", 3), ("brewpub", "United States", "Oregon", 1),
        ("brewpub", "Austria", "Kärnten", 1), (" Micro ", " United States", None, 1),
        ("large", "Ireland", None, 2), (None, "Spain", "Araba/Álava", 1),
    ], BREWERIES.gold_schema))
    assert spark.table("t_bronze.breweries_raw").count() == 9


def test_cleaned_refresh(spark, lake):
    names = jobs.LayerNames(silver_db="c_silver", gold_db="c_gold", bronze_db="c_bronze")
    silver = jobs.transform(spark, lake, edge_lines(spark), RUN_DATE, names, cleaning=True)
    assert sorted(r.id for r in silver.collect()) == ["a1", "a2", "a4", "a5", "a7"]
    a2 = silver.filter(F.col("id") == "a2").first()
    assert a2.latitude == 45.5
    rejected = {r.id: r.reasons for r in spark.read.parquet(lake.rejected).collect()}
    assert rejected == {"a3": ["latitude_invalid"], "a6": ["latitude_invalid"], None: ["id_missing"]}
    gold = jobs.aggregate(spark, lake, names)
    assert gold_rows(gold) == [("brewpub", "Austria", "Kärnten", 1), ("large", "Ireland", "unknown", 1),
                               ("micro", "United States", "Oregon", 3)]


def test_cleaning_steps_one_by_one(spark):
    scan = json_scan(current_landing(edge_lines(spark)))
    normalized = cl.normalize(scan.select(*BREWERIES.fields))
    a5 = normalized.filter(F.col("id") == "a5").first()
    assert (a5.brewery_type, a5.country, a5.state) == ("micro", "United States", "Oregon")
    deduped = cl.deduplicate(normalized)
    assert deduped.count() == 8
    valid, rejected = cl.validate(deduped)
    assert valid.count() + rejected.count() == deduped.count()
    filled = cl.fill_missing(valid)
    assert filled.filter(F.col("id") == "a7").first().state == "unknown"


def test_dedup_tie_break_is_deterministic(spark):
    # Two equally complete copies: the smaller text wins, NULL sorts after values.
    rows = [("x", "B", None), ("x", "A", None), ("x", None, "z"), (None, "n1", None), (None, "n2", None)]
    df = spark.createDataFrame(rows, "id string, name string, city string")
    for c in BREWERIES.fields:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    got = sorted(((r.id, r.name, r.city) for r in cl.deduplicate(df).collect()), key=str)
    assert got == sorted([("x", "A", None), (None, "n1", None), (None, "n2", None)], key=str)


def test_snapshot_overwrite_and_partition_sync(spark, lake):
    names = jobs.LayerNames(silver_db="o_silver", gold_db="o_gold", bronze_db="o_bronze")
    jobs.transform(spark, lake, edge_lines(spark), RUN_DATE, names)
    without_austria = [r for r in EDGE_RECORDS if r["id"] != "a4"]
    for _ in range(2):
        jobs.transform(spark, lake, edge_lines(spark, without_austria), RUN_DATE, names)
        gold = jobs.aggregate(spark, lake, names)
    silver_table = f"{quote(names.silver_db)}.{quote(names.silver_table)}"
    assert spark.table(silver_table).count() == 8
    parts = {(r.country, r.state) for r in catalog_partitions(spark, silver_table, ("country", "state")).collect()}
    assert ("Austria", "Kärnten") not in parts
    assert ("Spain", "Araba/Álava") in parts and ("Ireland", None) in parts and (" United States", None) in parts
    assert gold.agg(F.sum("brewery_count")).first()[0] == 8 and gold.count() == 5
    listed = {(r.database, r.table_name) for r in list_layer_tables(spark, [names.silver_db]).collect()}
    assert listed == {(names.silver_db, names.silver_table)}


def test_sql_records_and_export_round_trip(spark, lake, run_dir):
    names = jobs.LayerNames(silver_db="q_silver", gold_db="q_gold", bronze_db="q_bronze")
    jobs.transform(spark, lake, edge_lines(spark), RUN_DATE, names)
    jobs.aggregate(spark, lake, names)
    records = as_text_records(run_sql(spark, f"SELECT * FROM {names.gold_db}.{names.gold_table} ;  "))
    counts = sorted(r.brewery_count for r in records.collect())
    assert counts == ["1", "1", "1", "1", "2", "3"]
    assert records.filter(F.col("state").isNull()).count() == 2
    assert run_sql(spark, f"SELECT * FROM {names.gold_db}.{names.gold_table} WHERE 1 = 0;").count() == 0
    with pytest.raises(Exception):
        run_sql(spark, "SELECT * FROM q_gold.no_such_table").collect()
    # Values made up for the test that plain CSV settings would lose.
    tricky = spark.createDataFrame(
        [("", None, " pad ", "a,b"), ('q"uote', "new\nline", "Kärnten", "\\N"), (None, "", "x", "1")],
        "a string, b string, c string, d string",
    )
    folder = run_dir("export")
    export_delimited(tricky, folder)
    export_delimited(tricky, folder)
    back = read_delimited(spark, folder, tricky.columns)
    assert sorted(back.collect(), key=str) == sorted(tricky.collect(), key=str)


def test_backfill_resumes_without_touching_finished_dates(spark, lake, data_dir, monkeypatch):
    from tapline.sources.tables import SourceTables

    tables = SourceTables(spark, f"{data_dir}/sf0.001")
    write, written = jobs.write_snapshot, []

    def fail_on_fourth_date(df, path, *layout):
        if len(written) == 6:
            raise OSError("disk full")
        written.append(path)
        write(df, path, *layout)

    monkeypatch.setattr(jobs, "write_snapshot", fail_on_fourth_date)
    monkeypatch.setattr(jobs, "BATCHES_AT_ONCE", 1)
    with pytest.raises(OSError, match="disk full"):
        jobs.backfill(tables, lake)
    monkeypatch.undo()
    first = jobs.read_history(spark, lake, "gold")
    assert first.select("run_date").distinct().count() == 3
    finished = gold_rows(first)
    full = jobs.backfill(tables, lake)
    again = jobs.backfill(tables, lake)
    assert gold_rows(full) == gold_rows(again)
    dates = tables.bronze_lines.select("run_date").distinct().count()
    assert full.select("run_date").distinct().count() == dates
    assert set(finished) <= set(gold_rows(full))
    manifest = spark.read.parquet(lake.path("history/_manifest"))
    assert manifest.count() == dates
    silver = jobs.read_history(spark, lake, "silver")
    assert silver.count() == full.agg(F.sum("brewery_count")).first()[0]


def test_a_failed_date_leaves_the_dates_beside_it(spark, lake, data_dir, monkeypatch):
    from tapline.sources.tables import SourceTables

    tables = SourceTables(spark, f"{data_dir}/sf0.001")
    last = tables.bronze_lines.agg(F.max("run_date")).first()[0]
    type_rows = jobs.current_landing

    def fail_on_last_date(lines):
        if lines.filter(F.col("run_date") == last).count():
            raise OSError("disk full")
        return type_rows(lines)

    monkeypatch.setattr(jobs, "current_landing", fail_on_last_date)
    with pytest.raises(OSError, match="disk full"):
        jobs.backfill(tables, lake)
    finished = {r.run_date for r in jobs.read_history(spark, lake, "gold").select("run_date").distinct().collect()}
    landed = {r.run_date for r in tables.bronze_lines.select("run_date").distinct().collect()}
    assert finished == landed - {last}
    monkeypatch.undo()
    assert {r.run_date for r in jobs.backfill(tables, lake).select("run_date").distinct().collect()} == landed


def test_read_snapshot_restores_declared_order(spark, lake):
    names = jobs.LayerNames(silver_db="r_silver", gold_db="r_gold", bronze_db="r_bronze")
    jobs.transform(spark, lake, edge_lines(spark), RUN_DATE, names, publish=False)
    stored = read_snapshot(spark, lake.silver, BREWERIES.silver_schema, BREWERIES.silver_partitions)
    assert stored.columns == BREWERIES.silver_schema.fieldNames()
    assert json.dumps(stored.schema.jsonValue()) == json.dumps(BREWERIES.silver_schema.jsonValue())


def test_replacing_run_dates_clears_dates_without_rows(spark, run_dir):
    from tapline.plans.lake import replace_run_dates

    root = run_dir("by-date")
    schema = "run_date date, line_no bigint, reason string"
    first = spark.createDataFrame([(dt_date(1), 1, "not_json"), (dt_date(2), 5, "not_object")], schema)
    replace_run_dates(first, root, [dt_date(1), dt_date(2)])
    replace_run_dates(spark.createDataFrame([], schema), root, [dt_date(1)])
    stored = spark.read.schema("line_no bigint, reason string, run_date date").parquet(root)
    assert [(r.run_date, r.line_no) for r in stored.collect()] == [(dt_date(2), 5)]


def dt_date(day):
    import datetime

    return datetime.date(2026, 1, day)


def test_landing_log_hides_replaced_landings(spark, run_dir):
    import datetime

    from tapline.plans.lake import land_lines, log_landings, read_landed

    root = run_dir("landing")
    day, first, second = datetime.date(2026, 1, 9), datetime.datetime(2026, 1, 9, 3), datetime.datetime(2026, 1, 10, 3)
    lines = spark.createDataFrame(
        [(day, "s1", 1, 1, '{"id":"a"}', first), (day, "s2", 2, 1, '{"id":"b"}', first)],
        "run_date date, feed string, fetch_id bigint, line_no bigint, record string, landed_at timestamp_ntz",
    )
    land_lines(lines, f"{root}/lines")
    log_landings(lines.select("fetch_id", "landed_at", "run_date", "feed").distinct(), f"{root}/log")
    # Shard s1 is fetched again and is now an empty source: nothing to land, but its log row moves on.
    land_lines(lines.limit(0), f"{root}/lines")
    log_landings(spark.createDataFrame([(3, second, day, "s1")], "fetch_id bigint, landed_at timestamp_ntz, "
                                       "run_date date, feed string"), f"{root}/log")
    kept = [(r.feed, r.fetch_id) for r in read_landed(spark, f"{root}/lines", f"{root}/log").collect()]
    assert kept == [("s2", 2)]


def test_landing_times_keep_microseconds(spark, run_dir):
    from tapline.plans.lake import land_lines, log_landings, read_landed

    lines = lines_frame(spark, [("2026-12-09", "a", 1, 1, {"id": "x"}, "2026-12-09T01:02:03.123456")])
    path = run_dir("landing")
    land_lines(lines, path + "/lines")
    log_landings(lines, path + "/log")
    assert read_landed(spark, path + "/lines", path + "/log").count() == 1
