"""Seeded random fetch histories through the page jobs, against a plain-Python reading of the rules."""

import datetime as dt
import json
import random

from tapline.sources.pages import fetch_verdicts, flatten_pages, resumed_records, status_report

SCHEMA = ("fetch_id bigint, feed string, run_date date, attempt int, page int, url string, status int, "
          "body string, fetched_at timestamp_ntz")


def random_history(seed):
    """Responses made up for the test: several shards, attempts, retries and failures."""
    rng = random.Random(seed)
    rows, fetch_id, clock = [], 0, dt.datetime(2026, 3, 1, 2, 0)
    for shard in range(6):
        feed, day = f"s{shard}", dt.date(2026, 3, 1 + shard % 2)
        pages_total = rng.randint(0, 5)
        for attempt in range(1, rng.randint(1, 3) + 1):
            fetch_id += 1
            start = 1 if attempt == 1 or rng.random() < 0.5 else rng.randint(1, max(1, pages_total))
            stop = pages_total + 1 + rng.randint(0, 2)
            for page in range(start, stop + 1):
                if rng.random() < 0.1:
                    continue
                for _ in range(rng.choice([1, 1, 1, 2])):
                    clock += dt.timedelta(seconds=rng.randint(1, 30))
                    roll = rng.random()
                    if page > pages_total:
                        status, body = 200, rng.choice(["[]", " [ ] "])
                    elif roll < 0.1:
                        status, body = 429, '{"message":"Too Many Requests"}'
                    elif roll < 0.15:
                        status, body = 502, "<html>bad gateway</html>"
                    elif roll < 0.2:
                        status, body = None, None
                    else:
                        items = [{"id": f"{feed}-{page}-{i}"} for i in range(rng.randint(1, 4))]
                        body = json.dumps(items)
                        status = 200
                        if roll < 0.25:
                            body = body[:-3]
                    row = (fetch_id, feed, day, attempt, page, f"u?page={page}", status, body, clock)
                    rows.append(row)
                    if rng.random() < 0.1:
                        rows.append(row)
            if rng.random() < 0.3:
                break
    return rows


def length(status, body):
    if status != 200 or body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return len(value) if isinstance(value, list) else None


def label(status, body):
    n = length(status, body)
    return "ok" if n else "empty" if n == 0 else "failed"


def finals(rows, key):
    out = {}
    for r in rows:
        k = key(r)
        if k not in out or (r[8], r[0]) > (out[k][8], out[k][0]):
            out[k] = r
    return out


def expected_verdicts(rows):
    by_fetch = {}
    for (fid, page), r in finals(rows, lambda r: (r[0], r[4])).items():
        by_fetch.setdefault(fid, {})[page] = r
    out = {}
    for fid, pages in by_fetch.items():
        labels = {p: label(r[6], r[7]) for p, r in pages.items()}
        empties = [p for p, lab in labels.items() if lab == "empty"]
        end = min(empties) if empties else None
        failed = [p for p, lab in labels.items() if lab == "failed" and (end is None or p < end)]
        failed_page = min(failed) if failed else None
        verdict = ("failed" if failed_page is not None else "no_end" if end is None
                   else "empty_source" if end == 1 else "complete")
        records = (sum(length(pages[p][6], pages[p][7]) for p in pages if p < end and labels[p] == "ok")
                   if verdict == "complete" else None)
        out[fid] = (min(pages), end, failed_page, verdict, records)
    return out


def expected_resumed(rows):
    shards = {}
    for (feed, day, page), r in finals(rows, lambda r: (r[1], r[2], r[4])).items():
        shards.setdefault((feed, day), {})[page] = r
    out = []
    for (feed, day), pages in shards.items():
        empties = [p for p, r in pages.items() if label(r[6], r[7]) == "empty"]
        if not empties:
            continue
        end = min(empties)
        if any(p not in pages or label(pages[p][6], pages[p][7]) != "ok" for p in range(1, end)):
            continue
        n = 0
        for p in range(1, end):
            for item in json.loads(pages[p][7]):
                n += 1
                out.append((feed, day, n, p, item["id"]))
    return sorted(out)


def expected_flatten(rows):
    verdicts = expected_verdicts(rows)
    out = []
    for (fid, page), r in finals(rows, lambda r: (r[0], r[4])).items():
        end = verdicts[fid][1]
        if label(r[6], r[7]) == "ok" and (end is None or page < end):
            out += [(fid, page, i + 1, item["id"]) for i, item in enumerate(json.loads(r[7]))]
    return sorted(out)


def test_random_histories(spark):
    for seed in (1, 2, 3):
        rows = random_history(seed)
        pages = spark.createDataFrame(rows, SCHEMA)
        got = {r.fetch_id: (r.first_page, r.end_page, r.failed_page, r.verdict, r.records)
               for r in fetch_verdicts(status_report(pages)).collect()}
        assert got == expected_verdicts(rows), seed
        resumed = sorted((r.feed, r.run_date, r.line_no, r.page, json.loads(r.record)["id"])
                         for r in resumed_records(pages).collect())
        assert resumed == expected_resumed(rows), seed
        flat = sorted((r.fetch_id, r.page, r.position, json.loads(r.record)["id"]) for r in flatten_pages(pages).collect())
        assert flat == expected_flatten(rows), seed
