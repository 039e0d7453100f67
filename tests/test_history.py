"""Directory history operators against brute-force Python versions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tapline.operators import history as hist
from tapline.spec import BREWERIES

FIELDS = BREWERIES.fields
DATES = [dt.date(2026, 1, d) for d in (1, 2, 3, 5, 6)]


def random_chosen(seed: int):
    """Chosen rows made up for the test: ids appear, vanish, change and come back."""
    rng = random.Random(seed)
    rows = []
    for date in DATES:
        for i in range(12):
            if rng.random() < 0.25:
                continue
            row = {c: None for c in FIELDS}
            row["id"] = f"id{i:02d}"
            row["name"] = f"Brewery {i}" + ("" if rng.random() < 0.8 else " II")
            row["brewery_type"] = rng.choice(["micro", "brewpub", None])
            row["country"] = rng.choice(["Valdoria", "Lusavia", None])
            rows.append((date, *[row[c] for c in FIELDS]))
    return rows


def frame(spark, rows):
    schema = "run_date date, " + ", ".join(f"`{c}` string" for c in FIELDS)
    return spark.createDataFrame(rows, schema)


def by_date(rows):
    out = {}
    for row in rows:
        out.setdefault(row[0], {})[row[1]] = row[1:]
    return out


def test_diff_transitions_growth_and_versions(spark):
    rows = random_chosen(3)
    chosen = frame(spark, rows)
    steps = hist.date_steps(chosen.select("run_date"))
    paired = hist.paired_snapshots(chosen, steps)
    snap = by_date(rows)
    idx = {c: i for i, c in enumerate(FIELDS)}

    expected_diff, expected_moves, expected_growth = set(), {}, {}
    for k, d in enumerate(DATES):
        cur = snap.get(d, {})
        prev = snap.get(DATES[k - 1], {}) if k else {}
        for i, row in cur.items():
            key = (d, row[idx["country"]])
            g = expected_growth.setdefault(key, [0, 0, 0])
            g[0] += 1
            if i not in prev:
                g[1] += 1
        for i, row in prev.items():
            if i not in cur:
                expected_growth.setdefault((d, row[idx["country"]]), [0, 0, 0])[2] += 1
        if not k:
            continue
        for i in cur.keys() | prev.keys():
            if i not in prev:
                expected_diff.add((d, i, "added"))
            elif i not in cur:
                expected_diff.add((d, i, "removed"))
            elif cur[i] != prev[i]:
                expected_diff.add((d, i, "changed"))
            if i in cur and i in prev and cur[i][idx["brewery_type"]] != prev[i][idx["brewery_type"]]:
                move = (d, prev[i][idx["brewery_type"]], cur[i][idx["brewery_type"]])
                expected_moves[move] = expected_moves.get(move, 0) + 1

    diff = {(r.run_date, r.id, r.change) for r in hist.snapshot_diff(paired).collect()}
    assert diff == expected_diff
    moves = {(r.run_date, r.from_type, r.to_type): r.breweries for r in hist.type_transitions(paired).collect()}
    assert moves == expected_moves
    growth = {(r.run_date, r.country): [r.breweries, r.added, r.removed]
              for r in hist.growth_by_country(paired).collect()}
    assert growth == expected_growth
    changed = {(r.run_date, r.column_name): r.changed for r in hist.changed_field_counts(paired, steps).collect()}
    assert len(changed) == (len(DATES) - 1) * (len(FIELDS) - 1)
    name_changes = sum(1 for (d, i, c) in expected_diff if c == "changed"
                       and snap[d][i][idx["name"]] != snap[DATES[DATES.index(d) - 1]][i][idx["name"]])
    assert sum(v for (d, c), v in changed.items() if c == "name") == name_changes

    versions = hist.scd2_history(chosen, steps).collect()
    expected_versions = []
    for i in sorted({r[1] for r in rows}):
        current, start, n = None, None, 0
        for k, d in enumerate(DATES + [None]):
            row = snap.get(d, {}).get(i) if d else None
            if row != current or row is None:
                if current is not None:
                    expected_versions.append((i, n, start, d))
                current = row
                if row is not None:
                    n, start = n + 1, d
    got = sorted((r.id, r.version, r.valid_from, r.valid_to) for r in versions)
    assert got == sorted(expected_versions)


def test_directory_merge_is_order_free(spark):
    rows = random_chosen(5)
    chosen = frame(spark, rows)
    empty = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in FIELDS) + ", first_seen date, last_seen date")
    whole = hist.merge_directory(empty, hist.directory_rows(chosen))
    stepwise = empty
    for d in reversed(DATES):
        part = hist.directory_rows(chosen.filter(F.col("run_date") == F.lit(d)))
        stepwise = hist.merge_directory(stepwise, part)
    stepwise = hist.merge_directory(stepwise, hist.directory_rows(chosen.filter(F.col("run_date") == DATES[2])))
    assert sorted(whole.collect(), key=str) == sorted(stepwise.collect(), key=str)
    latest = {}
    for row in rows:
        seen = latest.get(row[1])
        latest[row[1]] = (min(seen[0], row[0]) if seen else row[0], max(seen[1], row[0]) if seen else row[0])
    assert {r.id: (r.first_seen, r.last_seen) for r in whole.collect()} == latest


def test_stored_directory_merges_only_new_run_dates(spark, run_dir):
    from tapline.entrypoints.history_reports import merge_into_directory, read_directory

    chosen = frame(spark, random_chosen(9))
    root = run_dir("directory")
    first = merge_into_directory(spark, root, chosen.filter(F.col("run_date") <= DATES[2]))
    second = merge_into_directory(spark, root, chosen)
    again = merge_into_directory(spark, root, chosen)
    assert first.endswith("/v1") and second.endswith("/v2") and again == second
    empty = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in FIELDS) + ", first_seen date, last_seen date")
    whole = hist.merge_directory(empty, hist.directory_rows(chosen))
    assert sorted(read_directory(spark, second).collect(), key=str) == sorted(whole.collect(), key=str)
