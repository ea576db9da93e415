"""Spelling variants against all pairs compared one by one."""

from __future__ import annotations

import random

from quadrante.llm.spelling import count_words, document_spelling, runs_of, spelling_variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def by_hand(counts, ratio=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


def test_variants_are_those_of_brute_force(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))) for _ in range(400)}
    words |= {"aaaa", "aaaaa", "aaaaaa", "b" * 300, "b" * 299, "b" * 150 + "a" + "b" * 149, "𐍈bcdef", "bcdef"}
    counts = {w: rng.choice([5, 6, 30, 31, 200, 1000]) for w in words}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    assert {tuple(r) for r in found.select("word", "n", "n_near", "form", "form_n", "root").collect()} == by_hand(counts)
    assert found.count() == len(counts)


def test_words_are_counted_over_all_texts(table):
    docs = table((1, "Colour colour-COLOUR color"), (1, "Colour colour-COLOUR color"), (2, None), (3, ""), (None, "Éclairs Éclairs2Éclairs éclairs"), (4, "colours " * 5))
    assert {tuple(r) for r in count_words(docs, least=3).collect()} == {("colour", 6), ("Éclairs", 3), ("colours", 5)}
    found = {r["word"]: (r["n_near"], r["form"]) for r in document_spelling(docs).collect()}
    assert found == {"colour": (1, None), "colours": (1, None)}
    assert document_spelling(docs.where("false")).count() == 0


def test_long_texts_are_cut_between_words():
    text = "abc DEFGHI " * 300_000 + "x" * 2_000_000 + " end"
    lists = list(runs_of(text))
    assert len(lists) > 2 and [w for found in lists for w in found] == text.lower().split()
