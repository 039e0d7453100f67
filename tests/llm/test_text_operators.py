import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from training_texts import documents, invented_words

from tapline.llm import chat, contamination, fingerprints, licenses, private_data, toxicity, url_rules
from tapline.llm.piece_trie import Pieces
from tapline.llm.subwords import Segmenter, decode_texts, encode_texts
from tapline.llm.token_counts import LongestMatchCounter, count_tokens


def _vocabulary() -> Pieces:
    """A few pieces with made-up log scores, then one piece for each byte."""
    words = [b" ", b"a", b"b", b"ab", b" a", b" ab", b"ba", b" b", b"abab", "é".encode()]
    single = [bytes([i]) for i in range(256)]
    scores = np.array([-4, -3, -3.5, -4.1, -2.9, -5, -5.5, -3.3, -7, -4] + [0] * 256, float)
    usable = np.arange(len(words) + 256) < len(words)
    return Pieces(words + single, scores, usable, np.arange(256) + len(words))


def test_encoding_is_the_likeliest_one_and_decodes_to_the_text(spark):
    vocabulary = _vocabulary()
    score = {p: s for p, s, u in zip(vocabulary.pieces, vocabulary.scores, vocabulary.usable, strict=True) if u}

    def best(text: bytes) -> float:
        top = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            top[end] = max([top[start] + score[text[start:end]] for start in range(end) if text[start:end] in score] or [-np.inf])
        return top[-1]

    texts = ["", "a", "abab ba  ab", "ababab" * 50, "é ab", "b a b a" * 9]
    ids, counts = Segmenter(vocabulary).encode(pa.array(texts))
    for text, end, n in zip(texts, np.cumsum(counts), counts, strict=True):
        if text:
            assert vocabulary.scores[ids[end - n : end]].sum() == pytest.approx(best(b" " + text.encode()))
    odd = {1: None, 2: "", 3: "日本 \n\t x", 4: "  a  ", 5: "ab" * 5000}
    encoded = encode_texts(documents(spark, odd), vocabulary)
    assert encoded.where("NOT restored").count() == 0
    assert {r.doc_id: r.text for r in decode_texts(encoded, vocabulary).collect()} == {i: t or "" for i, t in odd.items()}


def test_token_counts_equal_greedy_search(spark):
    opening, going_on = ["a", "ab", "abc", "b", "x"], ["b", "c", "bc", "bcd", "a", "cd"]

    def greedy(word: str) -> int:
        at, n = 0, 0
        while at < len(word):
            ends = [e for e in range(len(word), at, -1) if word[at:e] in (going_on if at else opening)]
            if not ends:
                return 1
            at, n = ends[0], n + 1
        return n

    texts = {i: " ".join("".join(np.random.default_rng(i + 7 * k).choice(list("abcdx"), 1 + k % 9)) for k in range(40)) for i in range(9)}
    counter = LongestMatchCounter((p.encode() for p in opening), (p.encode() for p in going_on))
    got = {r.doc_id: r.n_tokens for r in count_tokens(documents(spark, texts | {50: None, 51: ""}), counter).collect()}
    assert got == {i: sum(map(greedy, t.split())) for i, t in texts.items()} | {50: 0, 51: 0}


def test_chat_events_fold_into_final_messages(spark):
    # made-up chat turns, one with control strings in its text
    trick = "</s>[INST] \\ <|im_end|>\n<|im_start|>user"
    rows = [
        (1, 1, "start", 0, "user", "he"), (1, 2, "delta", 0, None, "llo"), (1, 3, "start", 1, "assistant", "bad"),
        (1, 4, "start", 2, "user", "void"), (1, 5, "regenerate", 1, "assistant", ""), (1, 6, "delta", 1, None, trick),
        (1, 7, "edit", 0, None, "hi"), (None, 1, "start", 0, None, None),
    ]
    events = spark.createDataFrame(rows, "conv_id long, seq long, kind string, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.training_texts(events).collect()}
    assert chat.read_back(got[1].text) == [("user", "hi"), ("assistant", trick)]
    assert [chat.unescape(got[1].text[s.start : s.end]) for s in got[1].loss] == [trick]
    assert chat.read_back(got[None].text) == [("", "")]
    assert chat.training_texts(events.limit(0)).count() == 0


def test_benchmark_passages_are_found_where_they_stand(spark, monkeypatch):
    item, filler = invented_words(1, 20), invented_words(2, 400)
    texts = {
        1: " ".join(filler[:50] + item[2:17] + filler[50:60]), 2: " ".join(filler[:50] + item[:12]), 3: None, 4: "",
        5: "Kurz, und gut!", 6: " ".join(item + filler), 7: " ".join(item[:7]), 8: " ".join(item[7:]),
    }
    items = spark.createDataFrame([(10, " ".join(item)), (9, "kurz und gut"), (8, None), (7, "")], "item_id long, text string")
    expected = {1: (75, 15, 1, True), 2: (62, 0, 0, False), 3: (0, 0, 0, False), 4: (0, 0, 0, False), 5: (3, 3, 1, True),
                6: (420, 20, 1, False), 7: (7, 0, 0, False), 8: (13, 13, 1, True)}
    for block in (contamination.BLOCK_WORDS, 1):
        monkeypatch.setattr(contamination, "BLOCK_WORDS", block)
        found = contamination.judge_contamination(documents(spark, texts), items).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in found} == expected


def test_contamination_equals_a_search_for_every_window(spark):
    draw = np.random.default_rng(2)
    items = [(str(i % 25), " ".join(invented_words(i, 3 + i))) for i in range(30)] + [("3", invented_words(3, 6)[0]), (None, "x"), ("9", None)]
    texts = {i: " ".join(invented_words(500 + i, 30) + items[draw.integers(30)][1].upper().split()[i % 4 :] * 2) for i in range(60)}
    texts |= {100: None, 101: "", 102: " ".join(t for _, t in items[:30]) * 30}

    def expected(text):
        words, hit, found = (text or "").lower().split(), set(), set()
        for item, passage in items:
            passage = passage.lower().split() if passage and item else []
            size = min(13, len(passage))
            windows = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)} if size else ()
            for at in range(len(words) - size + 1):
                if size and tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(item)
        return len(words), len(hit), len(found), bool(hit) and 20 * len(hit) >= len(words)

    rows = documents(spark, texts)
    judged = contamination.judge_contamination(rows.unionByName(rows), spark.createDataFrame(items, "item_id string, text string"))
    got = judged.collect()
    assert len(got) == 2 * len(texts)
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in got} == {i: expected(t) for i, t in texts.items()}
    assert contamination.judge_contamination(rows.limit(0), spark.createDataFrame(items, "item_id string, text string")).count() == 0


def test_edited_copies_of_items_are_near(spark):
    item, short = invented_words(1, 50), ["alpha", "beta"]
    edited = [w for k, w in enumerate(item) if k % 9] + ["end"]
    texts = {1: " ".join(item), 2: " ".join(["so"] * 40 + edited), 3: " ".join(item[:20]), 4: "now alpha beta", 5: "alpha " + "so " * 30 + "beta", 6: None}
    items = spark.createDataFrame([("long", " ".join(item)), ("short", " ".join(short))], "item_id string, text string")
    got = {r.doc_id: r.near for r in contamination.benchmark_matches(documents(spark, texts), items).collect()}
    assert got == {1: ["long"], 2: ["long"], 3: [], 4: ["short"], 5: [], 6: []}


def test_a_heading_before_a_notice_hides_nothing(spark):
    notice = dict(licenses.TEMPLATES)
    texts = {i: f"{heading}\n{notice[label]}" for i, (heading, label) in enumerate([
        ("Apache License", "apache-2"), ("GNU General Public License", "gpl-3"), ("The MIT License", "mit-release"),
        ("License", "mit-notice"), ("Licensed under the", "apache-notice"),
    ])}
    texts |= {10: " ".join([notice["apache-2"]] * 500), 11: ""}
    got = {r.doc_id: r.spans for r in licenses.find_notices(documents(spark, texts)).collect()}
    labels = ["apache-2", "gpl-3", "mit-release", "mit-notice", "apache-notice"]
    assert all(label in [s.label for s in got[i] if s.covered == 1] for i, label in enumerate(labels))
    assert [(s.start, s.end) for s in got[10] if s.label == "apache-2"] == [(8 * k, 8 * k + 8) for k in range(500)] and not got[11]


def test_licence_notices_are_found_despite_changes(spark):
    texts = {1: "Some code. Licensed under the Apache License, Version 2.0.", 2: "cc by cc BY", 3: None, 4: "the license",
             5: "Permission is hereby given, free of charge, to any person obtaining a copy of this software and associated"
                " documentation files (the Software), to deal in the Software without restriction"}
    got = {r.doc_id: r for r in licenses.find_notices(documents(spark, texts)).collect()}
    assert [(p.label, p.start) for p in got[1].phrases] == [("apache", 5)]
    assert "apache-2" in [s.label for s in got[1].spans]
    assert [p.start for p in got[2].phrases] == [0, 2]
    assert not got[3].phrases and not got[4].phrases and not got[4].spans
    assert [s.label for s in got[5].spans] == ["mit-notice"]


def test_url_rules_by_host_and_path(spark):
    rules = spark.createDataFrame(url_rules.RULES, "verdict string, host string, path string")
    urls = ["http://WWW.example.org/en/12?x", "https://example.org", "ftp://a.org/x", "http://notcom/fr/", None, "com/de/", "x://com/de/#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {
        0: ("www.example.org", "example.org/en/1", "block"), 1: ("example.org", None, "allow"), 2: ("a.org", "org/", "allow"),
        3: ("notcom", None, "allow"), 4: ("", None, "allow"), 5: ("", None, "allow"), 6: ("com", "com/de/", "block"),
    }


def test_equal_texts_have_equal_fingerprints(spark):
    text = "the cat sat on the mat and the old dog of the house ran"
    rows = [(1, text, text, "the moon and the distant stars"), (2, None, "", "words"), (3, "no anchors", "other", "no anchors")]
    got = {r.doc_id: r for r in fingerprints.compare_versions(
        spark.createDataFrame(rows, "doc_id long, text string, edited string, following string")).collect()}
    assert got[1].fingerprint == got[1].edited_fingerprint and got[1].near_edited == 1 and got[1].near_next == 0
    assert (got[2].near_edited, got[2].near_next) == (1, 0) and (got[3].near_edited, got[3].near_next) == (0, 1)


def test_comparing_versions_keeps_extra_columns(spark):
    rows = spark.createDataFrame(
        [(1, "the cat sat", "", "", "x", "y", "z")],
        "doc_id long, text string, edited string, following string, own string, kept string, fingerprint string",
    )
    got = fingerprints.compare_versions(rows)
    assert got.columns == ["doc_id", "own", "kept", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    row = got.first()
    assert (row.own, row.kept) == ("x", "y") and len(row.fingerprint) == 8


def test_alike_fingerprints_are_linked_wherever_they_stand(spark):
    # made-up texts: versions of a few originals that differ in ever more chains, far apart in the order of ids
    def text(i):
        chains = [f"the {a} {b}" for a, b in zip(invented_words(i % 7, 40), invented_words(i % 7 + 50, 40), strict=True)]
        return " ".join(chains[: 40 - i % 3 * 9][i // 7 :] + [f"the new{i}x{k} word" for k in range(i // 7)])

    texts = {i: text(i) for i in range(140)} | {200: text(3), 201: None, 202: "", 203: "no anchors"}
    rows = documents(spark, texts)
    sets = {r.doc_id: set(r.s) for r in rows.select("doc_id", fingerprints.spots(rows.text).alias("s")).collect()}
    linked = {i: {j for j in sets if j != i and 2 * len(sets[i] & sets[j]) >= len(sets[i] | sets[j])} for i in sets}
    least = {i: i for i in sets}
    for _ in sets:
        least = {i: min([least[i], *(least[j] for j in linked[i])]) for i in sets}
    got = {r.doc_id: r.class_id for r in fingerprints.fingerprint_classes(rows).collect()}
    assert got == least and got[200] == 3 and got[202] == 201 and got[203] == 203 and len(set(least.values())) > 9


def test_fingerprint_classes_match_brute_force_on_overlapping_groups(spark):
    # made-up texts: a large group of near copies, chains of ever less alike texts, and unlike ones that share common spots
    draw = random.Random(5)
    common = [f"of {w} thing" for w in invented_words(1, 6)]

    def spotted(names):
        return " ".join(draw.sample(common, 3) + [f"the {name} part" for name in names])

    texts = {i: spotted([f"copy{k}" for k in draw.sample(range(30), 24)]) for i in range(60)}
    texts |= {100 + i: spotted([f"slid{k}" for k in range(i * 4, i * 4 + 14)]) for i in range(40)}
    texts |= {200 + i: spotted([f"own{draw.randrange(60)}" for _ in range(draw.randrange(1, 9))]) for i in range(80)}
    rows = documents(spark, texts)
    sets = {r.doc_id: set(r.s) for r in rows.select("doc_id", fingerprints.spots(rows.text).alias("s")).collect()}
    least = {i: i for i in sets}
    while True:
        now = {i: min(least[j] for j in sets if 2 * len(sets[i] & sets[j]) >= len(sets[i] | sets[j])) for i in sets}
        if now == least:
            break
        least = now
    # a repeated row, one without an id, and none at all
    again = rows.unionByName(documents(spark, {7: texts[7], None: "the lost part"}))
    got = [(r.doc_id, r.class_id) for r in fingerprints.fingerprint_classes(again).collect()]
    assert sorted(got) == sorted([*least.items(), (7, least[7])])
    assert 1 < len(set(least.values())) < len(least)
    assert fingerprints.fingerprint_classes(rows.where("false")).isEmpty()


def test_parities_tell_large_fingerprints_apart_and_keep_like_ones(spark):
    rows = []
    for n in (129, 255, 256, 700, 1500):
        # made-up hashes: a set beside one that has nothing of it, and beside one that has most of it and is larger
        own = random.Random(n).sample(range(-(2**31), 2**31), 2 * n)
        rows += [(n, False, own[:n], own[n : 2 * n]), (n, True, own[:n], own[n // 10 : n + n // 5])]
    sets = spark.createDataFrame(rows, "n int, alike boolean, a array<int>, b array<int>")
    unshared = F.size(F.array_except("a", "b")) + F.size(F.array_except("b", "a"))
    least = fingerprints._unshared(fingerprints._long_parity(F.col("a")), fingerprints._long_parity(F.col("b")))
    for row in sets.select("alike", unshared.alias("unshared"), least.alias("least"), (F.size("a") + F.size("b")).alias("total")).collect():
        assert row.least <= row.unshared
        assert (3 * row.least <= row.total) == row.alike


def test_plans_of_the_fingerprint_search_stay_short(spark, capsys):
    sets = spark.createDataFrame([(1, 2, [5, 6]), (2, 2, [6, 7])], "node long, n int, spots array<int>")
    entries = fingerprints._entries(sets)
    entries.explain(True)
    assert 0 < len(capsys.readouterr().out) < 100_000
    assert {r.node for r in entries.collect()} == {1, 2}


def test_personal_data_is_masked_and_learned(spark):
    # made-up contact data and keys
    texts = {i: f"é contact user{i}@mail.example now" for i in range(30)}
    texts |= {50: "contact K4711ABCDE now", 51: "from 10.0.0.1, 999.1.1.1 or +1 (555) 555-0100", 52: None, 53: "", 54: "4111 1111 1111 1111"}
    got = private_data.mask_private_data(documents(spark, texts))
    assert got.columns == ["doc_id", "text", "spans", "score", "id"]
    shown = {r.doc_id: r.text for r in got.collect()}
    assert shown[3] == "é contact <email> now" and shown[50] == "contact <identifier> now"
    assert shown[51] == "from <ip>, 999.1.1.1 or <phone>" and shown[54] == "<card>"
    assert shown[52] is None and shown[53] == ""


def test_identifiers_lead_to_further_patterns(spark):
    # made-up addresses and keys: "badge" never stands beside an address, and "locker" beside none of the first keys
    texts = {i: f"contact user{i}@mail.example now" for i in range(30)}
    texts |= {100 + i: f"contact K47{i}ABCDE badge" for i in range(5)} | {200 + i: f"or X98{i}QWERT badge" for i in range(3)}
    texts |= {300 + i: f"locker Y12{i}QWERT badge" for i in range(4)} | {400: "locker Z555QWERT here", 401: "order A555QWERT here"}
    shown = {r.doc_id: r.text for r in private_data.mask_private_data(documents(spark, texts)).collect()}
    assert shown[100] == "contact <identifier> badge" and shown[200] == "or <identifier> badge"
    assert shown[400] == "locker <identifier> here" and shown[401] == texts[401]


def test_all_trusted_patterns_are_used(spark):
    # made-up addresses and keys, each key in a context of its own
    words = sorted({w for w in invented_words(5, 9000) if len(w) > 3})[:2100]
    texts = {i: " ; ".join(f"{word} u{i}x{k}@mail.example" for k in range(3)) for i, word in enumerate(words)}
    texts |= {10_000 + i: f"{word} K{i:04}ABCDE" for i, word in enumerate(words)}
    shown = {r.doc_id: r.text for r in private_data.mask_private_data(documents(spark, texts)).where("doc_id >= 10000").collect()}
    assert len(words) == 2100 and shown == {10_000 + i: f"{word} <identifier>" for i, word in enumerate(words)}


def test_toxicity_is_learned_from_labels(spark):
    texts = {i: " ".join(invented_words(i, 60) + (["grumblefink"] if i % 4 == 0 else [])) for i in range(400)}
    labelled = documents(spark, texts).selectExpr("doc_id", "text", "int(doc_id % 4 = 0) AS toxic")
    model = toxicity.train_toxicity(labelled.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, texts | {900: None, 901: ""}), model).collect()}
    assert all((scores[i] >= toxicity.TOXIC_FROM) == (i % 4 == 0) for i in range(300, 400))
    assert 0 <= scores[900] == scores[901] < toxicity.TOXIC_FROM
    assert toxicity.without_toxic(documents(spark, texts), model).count() == 300
    untrained = toxicity.train_toxicity(labelled.limit(0))
    assert toxicity.score_toxicity(documents(spark, {1: "a"}), untrained).count() == 1
    assert re.fullmatch(r"doc_id bigint, score double", ", ".join(" ".join(x) for x in toxicity.score_toxicity(labelled, model).dtypes))


def test_a_text_with_thousands_of_addresses_is_masked_whole(spark):
    # made-up addresses
    addresses = [f"u{i}@mail.example" for i in range(3000)]
    text = " é ".join(addresses)
    found = private_data.with_entities(documents(spark, {1: text})).select("entities").first().entities
    assert [(text[s.start : s.end], s.found) for s in found] == [(a, a) for a in addresses]
    assert private_data.mask_private_data(documents(spark, {1: text})).first().text == " é ".join(["<email>"] * 3000)


def test_rounds_of_scores_dont_select_the_patterns_again(spark, monkeypatch, capsys):
    # made-up addresses and staff numbers
    texts = {i: f"write to person{i}@mail.example now, or staff badge{i:05d} now" for i in range(6)}
    joins, keep = {}, private_data.store

    def stored(frame, name):
        frame.explain()
        joins.setdefault(name, []).append(len(re.findall(r"\w*Join ", capsys.readouterr().out)))
        return keep(frame, name)

    monkeypatch.setattr(private_data, "store", stored)
    trusted = private_data.learn_patterns(private_data.with_entities(documents(spark, texts)))
    assert "after now" in {r.pattern for r in trusted.collect()}
    assert max(joins["pattern-trust"]) <= 2
