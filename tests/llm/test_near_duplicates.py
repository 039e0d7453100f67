import random

from training_texts import documents, invented_words

from tapline.llm.components import connected_components
from tapline.llm.near_duplicates import near_duplicates


def _set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(texts):
    """Smallest reachable id by comparing all pairs."""
    sets = {i: _set(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    texts = {1: None, 2: "", 3: " \t\n", 4: "One two", 5: "one TWO", 6: "one two three"}
    for base in range(6):
        words = invented_words(base, 120)
        for copy in range(12):
            changed = list(words)
            for _ in range(draw.randint(0, 5)):
                changed[draw.randrange(len(words))] = "changed" + str(copy)
            texts[10 + 20 * base + copy] = " ".join(changed)
    texts[999] = " ".join(invented_words(99, 30_000))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == _groups(texts)


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    once = documents(spark, {7: "a b c d e f g", None: "a b c d e f g", 8: "A b c d e f g"})
    rows = near_duplicates(once.unionByName(once)).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in rows) == sorted(
        2 * [("7", "7", True), ("8", "7", False), ("None", "None", True)]
    )
    assert near_duplicates(once.limit(0)).count() == 0


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 90)] + [(200, 201), (201, 201)], "u long, v long")
    got = {r.id: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(91)} | {200: 200, 201: 200}
