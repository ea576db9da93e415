"""Near-duplicate documents by SimHash fingerprints, linked through the codewords of a covering code.

A fingerprint is 64 bits. The anchors are the words of a Hamming code: positions 1 to 63 hold its (63, 57) code and
position 0 is free, so every 64-bit word has an anchor at distance 1 or 0. Two fingerprints that differ
in t bits have a word between them at most (t + 1) / 2 bits from either, and that word's anchor lies within one bit
more of both. So each fingerprint is sent to every anchor of the words that near it, and fingerprints are
compared where they share an anchor. For t = 2 that is 33 anchors for a fingerprint, and no anchor can
receive more than 2,081 distinct fingerprints, however many documents are copies of each other."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrante.llm.common import free_name, map_texts
from quadrante.llm.components import connected_components
from quadrante.session import materialize
from quadrante.sources.tables import read_table

BITS = 64
SEED = 42
#: Hashes whose bits are counted at once.
SLICE = 1 << 16
#: For each bit of the syndrome, the positions of a word whose parity it is.
PARITY_MASKS = np.array([sum(1 << p for p in range(BITS) if p >> j & 1) for j in range(6)], np.uint64)


def fingerprint(text: str | None, words: int = 3) -> int:
    """Unsigned 64-bit SimHash of the text's shingles, repeats included; zero for a text without words.

    A-Z count as a-z and words end at ASCII white space. A text with fewer words than a shingle is one shingle."""
    held = (text or "").encode().lower().split()
    if not held:
        return 0
    joined = b" ".join(held)
    ends = np.cumsum([len(w) + 1 for w in held]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hash_of, seed = xxhash.xxh64_intdigest, SEED
    hashes = np.fromiter((hash_of(joined[a:b], seed) for a, b in zip(starts, ends[min(words, len(held)) - 1 :].tolist())), np.uint64)
    # The bits take eight times the room of the hashes, so long texts are counted in slices.
    slices = (hashes[k : k + SLICE].view(np.uint8).reshape(-1, 8) for k in range(0, len(hashes), SLICE))
    set_bits = sum(np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for part in slices)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def nearest_anchor(words: np.ndarray) -> np.ndarray:
    """The codeword within one bit of each 64-bit word: flip the position that the syndrome names."""
    syndrome = np.zeros(words.shape, np.uint64)
    for j, mask in enumerate(PARITY_MASKS):
        syndrome |= (np.bitwise_count(words & mask).astype(np.uint64) & np.uint64(1)) << np.uint64(j)
    return np.where(syndrome > 0, words ^ (np.uint64(1) << syndrome), words)


def anchors_near(words: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``words``, anchor): the distinct anchors through which a word can be linked."""
    flips = [sum(1 << p for p in c) for n in range((max_distance + 1) // 2 + 1) for c in combinations(range(BITS), n)]
    found = np.sort(nearest_anchor(words[:, None] ^ np.array(flips, np.uint64)[None, :]), axis=1)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(new)[0], found[new]


def links_in_group(prints: np.ndarray, docs: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one anchor as far as they are ``max_distance`` bits or less apart.

    A tree over each connected set stands for all its pairs."""
    links, waiting = [], np.arange(len(prints))
    reached: list[int] = []
    while len(waiting):
        if not reached:
            reached, waiting = [int(waiting[0])], waiting[1:]
        at = reached.pop()
        near = np.bitwise_count(prints[waiting] ^ prints[at]) <= max_distance
        links += [(int(docs[at]), int(docs[w])) for w in waiting[near]]
        reached += waiting[near].tolist()
        waiting = waiting[~near]
    return links


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``doc, digest, print`` per row of ``docs``: the text's xxhash64, and the fingerprint as a signed long with the same bits."""

    def scan(batches):
        for ids, digests, texts in batches:
            yield {"doc": ids, "digest": digests, "print": np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64).tolist()}

    rows = docs.select(F.col(f"`{doc_id}`").alias("doc"), F.xxhash64(F.col(f"`{text}`")).alias("digest"), F.col(f"`{text}`").alias("content"))
    return map_texts(rows, scan, {"doc": "long", "digest": "long", "print": "long"}, "doc", "digest", "content")


def fingerprint_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a, b`` between the documents of ``distinct`` (``doc, print``, each fingerprint once).

    They connect exactly the fingerprints that a chain of steps of at most ``max_distance`` bits connects."""

    def send(batches):
        for docs, prints in batches:
            rows, anchors = anchors_near(np.array(prints, np.int64).view(np.uint64), max_distance)
            yield {"anchor": anchors.view(np.int64), "print": np.array(prints, np.int64)[rows], "doc": np.array(docs, np.int64)[rows]}

    def compare(batches):
        open_group = np.zeros((3, 0), np.int64)
        for columns in batches:
            rows = np.concatenate([open_group, np.array(columns, np.int64)], axis=1)
            edges = np.flatnonzero(np.diff(rows[0])) + 1
            if not len(edges):
                open_group = rows
                continue
            open_group = rows[:, edges[-1] :]
            yield linked(rows[:, : edges[-1]], edges[:-1])
        yield linked(open_group, np.zeros(0, np.int64))

    def linked(rows, edges):
        bounds = np.concatenate([[0], edges, [rows.shape[1]]])
        found = []
        for k in np.flatnonzero(np.diff(bounds) > 1):
            group = rows[:, bounds[k] : bounds[k + 1]]
            found += links_in_group(group[1].view(np.uint64), group[2], max_distance)
        return {"a": [min(x) for x in found], "b": [max(x) for x in found]}

    sent = map_texts(distinct, send, {"anchor": "long", "print": "long", "doc": "long"}, "doc", "print")
    grouped = sent.repartition("anchor").sortWithinPartitions("anchor")
    return map_texts(grouped, compare, {"a": "long", "b": "long"}, "anchor", "print", "doc").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row of ``docs``.

    ``component_id`` is the smallest document id that a chain of links of at most ``max_distance`` bits reaches. Texts
    without words (null, empty, blank) have fingerprint zero and link like any other. Rows with a null id get the
    component of their fingerprint. Only ids and fingerprints are shuffled; equal fingerprints are linked
    through their smallest document, so copies never form pairs."""
    prints = materialize(fingerprints(docs, doc_id, text, words))
    first = materialize(prints.where("doc is not null").groupBy("print").agg(F.min("doc").alias("doc")))
    linked = connected_components(fingerprint_links(first, max_distance))
    groups = first.join(linked, F.col("doc") == F.col("node"), "left").select(F.col("print").alias("of_print"), F.coalesce("component", "doc").alias("component_id"))
    hexadecimal = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return prints.join(groups, F.col("print") == F.col("of_print"), "left").select(F.col("doc").alias(doc_id), hexadecimal.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row, all columns, of each near-duplicate group of ``docs``.

    The row with the smallest id stays; rows without an id come last. A row is known by its id and its text, so rows that share
    an id, or have none, go or stay one by one. Of rows that agree in both, one stays."""
    rows = materialize(fingerprints(docs, doc_id, text, words).groupBy("doc", "digest", "print").agg(F.count(F.lit(1)).alias("copies")))
    first = F.min(F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "digest", "copies")).alias("first")
    best = materialize(rows.groupBy("print").agg(first))
    linked = connected_components(fingerprint_links(best.select(F.col("print").alias("doc"), "print"), max_distance))
    grouped = best.join(linked, F.col("print") == F.col("node"), "left").groupBy(F.coalesce("component", "print").alias("component"))
    kept = materialize(grouped.agg(F.min("first").alias("first")).select("first.*"))

    of, digest = free_name(docs, "listed_doc"), free_name(docs, "listed_digest")
    listed = lambda keys: keys.select(F.col("doc").alias(of), F.col("digest").alias(digest))
    same_row = F.col(f"`{doc_id}`").eqNullSafe(F.col(of)) & (F.xxhash64(F.col(f"`{text}`")) == F.col(digest))
    others = rows.alias("r").join(kept.alias("k"), F.col("r.doc").eqNullSafe(F.col("k.doc")) & (F.col("r.digest") == F.col("k.digest")), "left_anti")
    repeated = kept.where("copies > 1")
    if repeated.isEmpty():
        return docs.join(listed(others), same_row, "left_anti")
    once = docs.join(listed(others.select("doc", "digest").union(repeated.select("doc", "digest"))), same_row, "left_anti")
    mark = free_name(docs, "row_digest")
    single = docs.join(listed(repeated), same_row, "left_semi").withColumn(mark, F.xxhash64(F.col(f"`{text}`"))).dropDuplicates([doc_id, mark]).drop(mark)
    return once.union(single)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))
