"""Alignment of two tokenizations against token spans compared one by one."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from quadrante.llm import alignment
from quadrante.llm.alignment import Aligner, align_tokenizers, vocabularies
from quadrante.llm.tokens import tokenizer_folder

TEXTS = [(1, "The  quick brown fox's 12345 jumps"), (1, "The  quick brown fox's 12345 jumps"), (2, None), (3, ""), (None, "naïve café \n\t ﷽ 𐍈<|endoftext|></s>"), (4, " "), (5, " ﬁne"), (6, "abc" * 4000), (7, "don't stop,\nnow 12 "), (8, "don't stop,\nnow 12"), (9, "one \u2581 two"), (10, "one \u3000 two"), (11, "tab\tand é")]


def spans(ids, tokens):
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(tokens.pieces[i]), i))
        at = out[-1][1]
    return out


def by_hand(text):
    first, second = vocabularies(tokenizer_folder())
    if not text:
        return [], [], [], []
    a, b = spans(first.encode(text), first), spans(second.encode(text), second)
    if b"".join(second.pieces[x[2]] for x in b) != b" " + text.encode():
        return [], [], [], []
    links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
    ends = sorted({x[1] for x in a} & {y[1] for y in b})
    cut = lambda side: [",".join(str(i) for s, e, i in side if low <= s and e <= high) for low, high in zip([0, *ends], ends)]
    return a, b, links, [f"{x}|{y}" for x, y in zip(cut(a), cut(b), strict=True)]


@pytest.mark.parametrize("bundle", [1, 1 << 20])
def test_figures_are_those_of_brute_force(spark, table, monkeypatch, bundle):
    monkeypatch.setattr(alignment, "BUNDLE_LINKS", bundle)
    monkeypatch.setattr(alignment, "WINDOW", 1 if bundle == 1 else 1 << 16)
    expected = [(i, *by_hand(t)) for i, t in TEXTS]
    n = Counter(link for *_, links, _ in expected for link in links)
    most = {b: max(c for (_, y), c in n.items() if y == b) for _, b in n}
    rows = [(i, len(a), len(b), len(g), len(links), sum(n[x] == most[x[1]] for x in links), sum(n[x] for x in links), hashlib.sha256(";".join(g).encode()).hexdigest() if a else "")
            for i, a, b, links, g in expected]
    found, pairs = align_tokenizers(table(*TEXTS).repartition(3))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, rows))
    assert {(r["a"], r["b"]): (r["n"], r["best"]) for r in pairs.collect()} == {k: (c, c == most[k[1]]) for k, c in n.items()}
    assert align_tokenizers(table(*TEXTS).where("false"))[0].count() == 0
    assert align_tokenizers(table((1, None), (2, "")))[0].where("n_links = 0 and groups_sha256 = ''").count() == 2


def test_long_text_is_cut_into_the_same_groups(monkeypatch):
    first, second = vocabularies(tokenizer_folder())
    text = "some words, repeated; " * 60_000
    whole = Aligner(first, second).align(text)
    monkeypatch.setattr(alignment, "WINDOW", 1000)
    cut = Aligner(first, second).align(text)
    assert cut[:4] == whole[:4] and (cut[4] == whole[4]).all() and len(cut[4]) == cut[0] + cut[1] - cut[2]


def test_words_are_aligned_like_whole_texts():
    first, second = vocabularies(tokenizer_folder())
    by_word, whole = Aligner(first, second), Aligner(first, second)
    assert by_word.by_word
    whole.by_word = False
    for text in ("It's 3,5 o'clock\nnow and-then <s> é😀 x", "a", "same same  same", "<|endoftext|> </s> <0x0A>"):
        one, other = by_word.align(text), whole.align(text)
        assert one[:4] == other[:4] and sorted(one[4]) == sorted(other[4])
