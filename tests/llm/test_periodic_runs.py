import hashlib

import numpy as np
from training_texts import documents

from tapline.llm.periodic_runs import find_periodic_runs, periodic_runs, summarize_runs


def _by_trying_all_periods(words):
    """Runs (start, length, period) of one text."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smallest = all(run[shorter:] != run[:-shorter] for shorter in range(1, period))
            if end > start and len(run) >= max(6, 4 * period) and smallest:
                runs.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_found_by_trying_all_periods():
    draw = np.random.default_rng(4)
    for _ in range(300):
        cycle = lambda: np.resize(draw.integers(0, 3, draw.integers(1, 12)), draw.integers(0, 70))
        texts = [np.concatenate([cycle(), draw.integers(0, 2, draw.integers(0, 9)), cycle()]) for _ in range(4)] + [np.zeros(0, int)]
        first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        start, length, period = periodic_runs(np.concatenate(texts).astype(np.uint64), first)
        found = [[] for _ in texts]
        for run in zip(start.tolist(), length.tolist(), period.tolist(), strict=True):
            text = int(np.searchsorted(first, run[0], "right")) - 1
            found[text].append((run[0] - int(first[text]), *run[1:]))
        assert found == [_by_trying_all_periods(t.tolist()) for t in texts]


def test_texts_are_collapsed_to_the_first_period(spark):
    texts = {
        1: None, 2: "", 3: " \n ", 4: "one  two", 5: "x " + "go on " * 5 + "y", 6: "a\n" * 6, 7: "a " * 5,
        8: "ab " * 7 + "cd " * 7, 9: "lo ng " * 40_000, 10: "A a " * 4,
    }
    rows = documents(spark, texts)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in find_periodic_runs(rows.unionByName(rows)).collect()}
    assert got == {
        1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([], "one two"), 5: ([(1, 10, 2)], "x go on y"), 6: ([(0, 6, 1)], "a"),
        7: ([], "a a a a a"), 8: ([(0, 7, 1), (7, 7, 1)], "ab cd"), 9: ([(0, 80_000, 2)], "lo ng"), 10: ([(0, 8, 2)], "A a"),
    }
    assert find_periodic_runs(rows.limit(0)).count() == 0


def test_summaries_name_the_longest_run(spark):
    texts = {1: "ab " * 7 + "cd " * 7, 2: None, 3: "x y z " * 5 + "x"}
    got = {r.doc_id: tuple(r)[1:] for r in summarize_runs(find_periodic_runs(documents(spark, texts))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (2, 0, 7, 1, 7000, digest("0,7,1\n7,7,1\n"), digest("ab cd")),
        2: (0, None, None, None, None, digest(""), digest("")),
        3: (1, 0, 16, 3, 5333, digest("0,16,3\n"), digest("x y z")),
    }
