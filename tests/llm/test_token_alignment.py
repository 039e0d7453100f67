from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from training_texts import documents, invented_words

from tapline.llm import token_alignment
from tapline.llm.piece_trie import vocabulary_path
from tapline.llm.text_arrays import store


@pytest.fixture(scope="module")
def vocabularies():
    return [vocabulary_path(name) for name in (token_alignment.BYTE_LEVEL, token_alignment.PIECES)]


def _spans(tokens):
    ends = [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]
    return [(end - len(token), end) for token, end in zip(tokens, ends, strict=True)]


def _by_comparing_all_tokens(texts, vocabularies):
    """Figures of each text from the tokenizers' own output and every pair of tokens."""
    tokenizers = token_alignment.read_tokenizers(*vocabularies)
    a, b = Tokenizer.from_file(vocabularies[0]), SentencePieceProcessor(model_file=vocabularies[1])
    a.encode_special_tokens = True
    links, found = {}, {}
    for i, text in texts.items():
        ids_a, ids_b = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        in_a, in_b = [tokenizers.byte_level_tokens[t] for t in ids_a], [tokenizers.piece_tokens[t] for t in ids_b]
        if not b"".join(in_a) == b"".join(in_b) == f" {text}".encode():
            links[i], found[i] = [], (0, 0, 0, "")
            continue
        spans_a, spans_b = _spans(in_a), _spans(in_b)
        links[i] = [(x, y) for x, (s, e) in zip(ids_a, spans_a, strict=True) for y, (t, f) in zip(ids_b, spans_b, strict=True) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in spans_a} & {e for _, e in spans_b}):
            sides = [[str(x) for x, (s, e) in zip(ids, spans, strict=True) if start <= s < end] for ids, spans in ((ids_a, spans_a), (ids_b, spans_b))]
            groups.append("|".join(map(",".join, sides)))
            start = end
        found[i] = (len(ids_a), len(ids_b), len(groups), ";".join(groups))
    counts = Counter(pair for each in links.values() for pair in set(each))
    best = {x: max(n for (y, _), n in counts.items() if y == x) for x, _ in counts}
    return {i: (*found[i][:3], len(links[i]), found[i][3], sum(counts[p] == best[p[0]] for p in links[i]), sum(counts[p] for p in links[i])) for i in texts}


def _figures(rows, vocabularies):
    tokenizers = token_alignment.read_tokenizers(*vocabularies)
    aligned = store(token_alignment.align_tokens(rows, tokenizers), "aligned")
    return token_alignment.link_statistics(aligned, len(tokenizers.piece_tokens))


def test_figures_equal_a_comparison_of_all_tokens(spark, vocabularies, monkeypatch):
    odd = [
        None, "", " ", "a", "</s> <s> <|endoftext|> <0x41>", "a  b", "a   b \n c ", "x   y", "　 b", "▁a b", "\n\t a", "é è  à",
        "日本 語 です 。", "\x00 a \x1c b", "é ́e", "🙂 🙂🙂", "it's  'll x", "a" * 300,
    ]
    texts = dict(enumerate(odd)) | {100 + i: " ".join(invented_words(i % 20, 30)) + " ..." for i in range(40)}
    expected = _by_comparing_all_tokens(texts, vocabularies)
    for words, links in ((token_alignment.KNOWN_WORDS, token_alignment.BLOCK_LINKS), (10, 50)):
        monkeypatch.setattr(token_alignment, "KNOWN_WORDS", words)
        monkeypatch.setattr(token_alignment, "BLOCK_LINKS", links)
        monkeypatch.setattr(token_alignment, "CHUNK_BYTES", links)
        got = _figures(documents(spark, texts), vocabularies).collect()
        assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups or "", r.n_best, r.count_sum) for r in got} == expected


def test_repeated_rows_long_texts_and_no_rows(spark, vocabularies):
    rows = documents(spark, {1: "one two", None: "one two", 3: " " * 1_000_000 + "word " * 30_000})
    got = sorted(((str(r.doc_id), r.n_links > 0, r.count_sum) for r in _figures(rows.unionByName(rows), vocabularies).where("coalesce(doc_id, 0) < 3").collect()))
    assert len(got) == 4 and len(set(got)) == 2 and got[0][1]
    assert _figures(rows.limit(0), vocabularies).count() == 0
