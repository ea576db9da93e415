"""SimHash fingerprints and groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from quadrante.llm import components
from quadrante.llm.components import connected_components
from quadrante.llm.simhash import anchors_near, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates, nearest_anchor
from quadrante.session import materialize


def groups_by_hand(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_fingerprint_matches_its_definition():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 4, 50):
        words = [rng.choice(["Ab", "é", "c,", "d"]) for _ in range(n)]
        lower = [w.replace("A", "a") for w in words]
        shingles = [" ".join(lower[i : i + 3]) for i in range(max(1, n - 2))] if n else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(" \t".join(words)) == expected
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_every_word_has_one_anchor_within_a_bit():
    words = np.random.default_rng(2).integers(0, 1 << 63, 500, np.uint64) * np.uint64(2)
    anchors = nearest_anchor(words)
    assert (np.bitwise_count(words ^ anchors) <= 1).all() and (nearest_anchor(anchors) == anchors).all()
    assert len(anchors_near(words, 2)[0]) <= 33 * len(words)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_what_brute_force_connects(spark, distance):
    rng = random.Random(distance)
    prints = set()
    for _ in range(12):
        center = rng.getrandbits(64)
        for _ in range(12):
            center ^= sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 5))})
            prints.add(center)
    rows = [(k, p - (1 << 64) if p >> 63 else p) for k, p in enumerate(sorted(prints))]
    found = fingerprint_links(spark.createDataFrame(rows, "doc long, print long").repartition(4), distance).collect()
    near = [(a, b) for a, p in rows for b, q in rows if a < b and ((p ^ q) & ((1 << 64) - 1)).bit_count() <= distance]
    nodes = [k for k, _ in rows]
    assert groups_by_hand(nodes, [tuple(r) for r in found]) == groups_by_hand(nodes, near)
    assert {tuple(r) for r in found} <= set(near)


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(300, 200), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == groups_by_hand({n for link in chain for n in link}, chain)


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rng = random.Random(4)
    shuffled, low_ends = rng.sample(range(10, 2000), 800), [0, *rng.sample(range(3000, 9000), 500), 1]
    links = [*zip(shuffled, shuffled[1:]), *zip(low_ends, low_ends[1:])]
    stored = []
    monkeypatch.setattr(components, "materialize", lambda df: stored.append(1) or materialize(df))
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(shuffled, min(shuffled)) | dict.fromkeys(low_ends, 0)
    assert len(stored) <= 2 + 2 * 12


def test_groups_of_odd_documents(table):
    text = " ".join(f"word{k}" for k in range(200))
    docs = table((4, text), (3, text), (9, None), (8, ""), (7, "another text"), (None, text), (5, "ANOTHER  text"), (5, "ANOTHER  text"))
    found = {(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found == {(4, 3), (3, 3), (9, 8), (8, 8), (7, 5), (5, 5), (None, 3)}
    assert near_duplicates(docs.where("false")).count() == 0


def test_one_row_of_each_group_stays(table):
    one, two, three, four = (" ".join(f"{of}{k}" for k in range(200)) for of in ("one", "two", "three", "four"))
    docs = table((1, one), (2, two), (2, one), (3, three), (3, three), (4, three.upper()), (None, four), (None, four), (None, four.upper()), (None, two), (9, None), (8, ""))
    kept = drop_near_duplicates(docs)
    found = sorted((r["doc_id"] or 0, (r["text"] or "").lower()) for r in kept.collect())
    assert found == [(0, four), (1, one), (2, two), (3, three), (8, "")] and kept.columns == docs.columns
    assert drop_near_duplicates(docs.where("doc_id in (1, 2)")).count() == 2
    assert drop_near_duplicates(docs.where("false")).count() == 0
