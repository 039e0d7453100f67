"""The paged-API reader against pages served from files, and schema-evolving snapshots."""

import io
import json
import os
from http.client import IncompleteRead
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from tapline.sources.paged_api import PagedFetchIncomplete, fetch, scan_paged_api


def serve(folder, pages):
    """Write page bodies as files; None leaves a page missing (a 404)."""
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local, exist_ok=True)
    for page, body in pages.items():
        if body is not None:
            with open(os.path.join(local, f"{page}.json"), "w", encoding="utf-8") as handle:
                handle.write(body)
    return "file://" + local + "/{page}.json"


def records(n):
    # Directory records made up for the test.
    return json.dumps([{"id": f"r{i}"} for i in range(n)])


def test_paged_reader_stops_at_first_empty_page(spark, run_dir):
    root = run_dir("api")
    normal = serve(f"{root}/normal", {1: records(4), 2: records(4), 3: records(1), 4: "[]", 5: "[]", 6: records(2)})
    gap = serve(f"{root}/gap", {1: records(4), 2: "[]", 3: records(1), 4: "[]"})
    throttled = serve(f"{root}/throttled", {1: records(4), 2: None, 3: "[]"})
    got = scan_paged_api(spark, {"normal": normal, "gap": gap, "throttled": throttled}, wave_pages=3,
                         pages_per_partition=2)
    pages = {(r.source, r.page): (r.status, r.body) for r in got.collect()}
    assert sorted(p for s, p in pages if s == "normal") == [1, 2, 3, 4]
    assert sorted(p for s, p in pages if s == "gap") == [1, 2]
    assert pages[("throttled", 2)] == (404, None)
    assert sum(len(json.loads(b)) for (s, _), (st, b) in pages.items() if s == "normal" and st == 200) == 9


def test_paged_reader_fails_without_an_end(spark, run_dir):
    root = run_dir("api-no-end")
    endless = serve(f"{root}/endless", {p: records(1) for p in range(1, 8)})
    with pytest.raises(PagedFetchIncomplete, match="endless"):
        scan_paged_api(spark, {"endless": endless}, wave_pages=3, max_pages=6)
    gone = serve(f"{root}/gone", {1: records(1)})
    with pytest.raises(PagedFetchIncomplete, match="from 3 to 4 was served: gone"):
        scan_paged_api(spark, {"gone": gone}, wave_pages=2)


def test_fetch_asks_again_while_the_source_cannot_serve(monkeypatch):
    # Responses made up for the test: throttled, cut short, out of order, then whole.
    answers = [HTTPError("u", 429, "", None, io.BytesIO()), IncompleteRead(b"[{"), HTTPError("u", 503, "", None, io.BytesIO()),
               addinfourl(io.BytesIO(b"[]"), {}, "u", 200), HTTPError("u", 404, "", None, io.BytesIO(b"none"))]

    def answer(url, timeout):
        now = answers.pop(0)
        if isinstance(now, Exception):
            raise now
        return now

    monkeypatch.setattr("urllib.request.urlopen", answer)
    monkeypatch.setattr("time.sleep", lambda seconds: None)
    assert fetch("https://api.invalid/1", timeout=1, retries=3) == (200, "[]")
    assert fetch("https://api.invalid/2", timeout=1, retries=3) == (404, "none")
