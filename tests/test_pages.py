import datetime as dt
import json
import random

from tapline.operators.sequence import exclusive_offsets
from tapline.sources.pages import (
    combined_fetch_status,
    fetch_verdicts,
    flatten_pages,
    overlapping_records,
    resumed_records,
    status_counts,
    status_report,
)

PAGE_SCHEMA = (
    "fetch_id bigint, feed string, run_date date, attempt int, page int, url string, status int, "
    "body string, fetched_at timestamp_ntz"
)
DAY = dt.date(2026, 1, 5)
T0 = dt.datetime(2026, 1, 5, 2, 0, 0)


def records(prefix: str, n: int) -> str:
    # Directory records made up for the test.
    return json.dumps([{"id": f"{prefix}-{i}", "name": f"Brewery {prefix}{i}"} for i in range(n)])


def page_rows(fetch_id, feed, attempt, pages, start_second=0):
    """pages: list of (page, status, body); responses one second apart."""
    out = []
    for i, (page, status, body) in enumerate(pages):
        when = T0 + dt.timedelta(seconds=start_second + i)
        out.append((fetch_id, feed, DAY, attempt, page, f"https://api.invalid/p?page={page}", status, body, when))
    return out


def frame(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def verdicts(spark, rows):
    return {r.fetch_id: r for r in fetch_verdicts(status_report(frame(spark, rows))).collect()}


def test_verdicts_follow_the_page_sequences(spark):
    rows = []
    rows += page_rows(1, "normal", 1, [(1, 200, records("a", 4)), (2, 200, records("b", 4)), (3, 200, records("c", 1)),
                                        (4, 200, "[]"), (5, 200, "[]")])
    rows += page_rows(2, "empty", 1, [(1, 200, " [ ] ")])
    rows += page_rows(3, "error", 1, [(1, 200, records("d", 4)), (2, 429, '{"message":"slow"}'),
                                       (3, 200, records("e", 1)), (4, 200, "[]")])
    rows += page_rows(4, "html", 1, [(1, 200, records("f", 4)), (2, 502, "<html>bad gateway</html>"), (3, 200, "[]")])
    rows += page_rows(5, "gap", 1, [(1, 200, records("g", 4)), (2, 200, "[]"), (3, 200, records("h", 1)),
                                     (4, 200, "[]")])
    rows += page_rows(6, "noend", 1, [(1, 200, records("i", 2)), (2, 200, records("j", 2))])
    rows += page_rows(7, "cut", 1, [(1, 200, records("k", 3)[:-5]), (2, 200, "[]")])
    rows += page_rows(8, "timeout", 1, [(1, None, None), (2, 200, "[]")])
    got = verdicts(spark, rows)
    assert (got[1].verdict, got[1].end_page, got[1].records) == ("complete", 4, 9)
    assert (got[2].verdict, got[2].end_page, got[2].records) == ("empty_source", 1, None)
    assert (got[3].verdict, got[3].failed_page) == ("failed", 2)
    assert (got[4].verdict, got[4].failed_page) == ("failed", 2)
    assert (got[5].verdict, got[5].end_page, got[5].records) == ("complete", 2, 4)
    assert (got[6].verdict, got[6].end_page, got[6].records) == ("no_end", None, None)
    assert (got[7].verdict, got[7].failed_page) == ("failed", 1)
    assert (got[8].verdict, got[8].failed_page) == ("failed", 1)


def test_final_response_is_the_latest_and_copies_count_once(spark):
    retry = page_rows(1, "s", 1, [(1, 500, '{"message":"oops"}'), (1, 200, records("a", 2))])
    copy = [retry[1]]
    rows = retry + copy + page_rows(1, "s", 1, [(2, 200, "[]")], start_second=10)
    report = {r.page: r for r in status_report(frame(spark, rows)).collect()}
    assert (report[1].label, report[1].status, report[1].n_elements, report[1].tries) == ("ok", 200, 2, 2)
    counts = {r.status: (r.responses, r.pages) for r in status_counts(frame(spark, rows)).collect()}
    assert counts == {500: (1, 1), 200: (2, 2)}


def test_flatten_keeps_duplicates_and_stops_at_end(spark):
    body = json.dumps([{"id": "x"}, {"id": "x"}, "message"])
    rows = page_rows(1, "s", 1, [(1, 200, body), (2, 200, "[]"), (3, 200, records("late", 2))])
    flat = sorted((r.page, r.position, r.record) for r in flatten_pages(frame(spark, rows)).collect())
    assert [(p, n) for p, n, _ in flat] == [(1, 1), (1, 2), (1, 3)]
    assert json.loads(flat[0][2]) == {"id": "x"} and json.loads(flat[2][2]) == "message"


def test_resume_combines_attempts(spark):
    # Attempt 1 stops after page 2; attempt 2 resumes at page 2 and finishes.
    rows = page_rows(10, "s", 1, [(1, 200, records("a", 3)), (2, 200, records("b", 3)[:-3])])
    rows += page_rows(11, "s", 2, [(2, 200, records("b", 3)), (3, 200, records("c", 2)), (4, 200, "[]")], 100)
    # A second shard that never reaches an empty page and one with a missing page.
    rows += page_rows(12, "noend", 1, [(1, 200, records("d", 2))])
    rows += page_rows(13, "missing", 1, [(1, 200, records("e", 2)), (3, 200, records("f", 2)), (4, 200, "[]")])
    pages = frame(spark, rows)
    _, status = combined_fetch_status(pages)
    st = {r.feed: r for r in status.collect()}
    assert st["s"].succeeded and st["s"].end_page == 4
    assert not st["noend"].succeeded and st["noend"].problem == "no_end"
    assert not st["missing"].succeeded and st["missing"].bad_page == 2 and st["missing"].problem == "missing_page"
    got = sorted((r.line_no, r.page, json.loads(r.record)["id"]) for r in resumed_records(pages).collect())
    expected_ids = [f"a-{i}" for i in range(3)] + [f"b-{i}" for i in range(3)] + [f"c-{i}" for i in range(2)]
    assert [g[0] for g in got] == list(range(1, 9))
    assert [g[2] for g in got] == expected_ids
    assert [g[1] for g in got] == [1, 1, 1, 2, 2, 2, 3, 3]


def test_overlap_records(spark):
    first = json.dumps([{"id": "a"}, {"id": "edge"}])
    second = json.dumps([{"id": "edge"}, {"id": 7}, {"Id": "edge"}])
    rows = page_rows(1, "s", 1, [(1, 200, first), (2, 200, second), (3, 200, "[]")])
    got = [(r.id, r.pages, r.copies) for r in overlapping_records(resumed_records(frame(spark, rows))).collect()]
    assert got == [("edge", [1, 2], 2)]


def test_offsets_match_running_sums(spark):
    rng = random.Random(7)
    data = []
    for group in ("g1", "g2"):
        for page in rng.sample(range(1, 20000), 300):
            data.append((group, page, rng.randint(0, 200)))
    df = spark.createDataFrame(data, "g string, page int, n int")
    got = {(r.g, r.page): r.offset for r in exclusive_offsets(df, ["g"], "page", "n", block=64).collect()}
    expected = {}
    for group in ("g1", "g2"):
        total = 0
        for _, page, n in sorted(d for d in data if d[0] == group):
            expected[(group, page)] = total
            total += n
    assert got == expected
