"""Benchmark passages inside documents, found by a prefix-filtered join.

Every benchmark item is a set of windows of ten words. A document contains a window only if it contains the window's
rarest word, so the windows are keyed by that one word (the prefix that exact containment needs), with rarity
counted over all documents. A document word that is such a key puts the window at one position; the window has to fit
into the document there, and then its words are compared.

The benchmark is handled in blocks of bounded size, so the table that each task holds does not grow with it."""

from __future__ import annotations

from collections import Counter
from functools import reduce

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrante.llm.common import map_texts
from quadrante.sources.tables import read_table

WINDOW = 10
#: Characters of benchmark text per block.
BLOCK_CHARS = 1 << 20
#: Word characters are digits, letters and everything beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def windows_of(words: list[bytes], window: int = WINDOW) -> list[tuple[bytes, ...]]:
    """All runs of ``window`` words; a shorter text is one window, a text without words none."""
    return [tuple(words[i : i + window]) for i in range(max(1, len(words) - window + 1))] if words else []


def document_frequencies(docs: DataFrame, text: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many rows of ``docs`` each word of ``vocabulary`` occurs."""
    known = docs.sparkSession.sparkContext.broadcast(frozenset(vocabulary))

    def count(batches):
        found: Counter[bytes] = Counter()
        for (texts,) in batches:
            for t in texts:
                found.update(known.value.intersection(words_of(t)))
        yield {"word": list(found), "n": list(found.values())}

    counts = map_texts(docs, count, {"word": "binary", "n": "long"}, text)
    return {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator()}


def prefix_index(items: list[tuple[str, str]], frequency: dict[bytes, int], window: int) -> dict[bytes, list[tuple[int, list[bytes], list[str]]]]:
    """Rarest word of each distinct window -> (its place there, the window, the items that hold it)."""
    holders: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in items:
        for found in windows_of(words_of(text), window):
            holders.setdefault(found, set()).update([] if item is None else [item])
    index: dict[bytes, list[tuple[int, list[bytes], list[str]]]] = {}
    for found, held in holders.items():
        rarest = min(found, key=lambda w: (frequency.get(w, 0), w))
        index.setdefault(rarest, []).append((found.index(rarest), list(found), sorted(held)))
    return index


def scan_block(docs: DataFrame, doc_id: str, text: str, items: list[tuple[str, str]], window: int) -> DataFrame:
    """Per row of ``docs``: word count, and the spans and items of the windows of ``items`` found in it."""
    frequency = document_frequencies(docs, text, {w for _, t in items for w in words_of(t)})
    shared = docs.sparkSession.sparkContext.broadcast(prefix_index(items, frequency, window))

    def find(batches):
        index = shared.value
        for ids, texts in batches:
            out: dict[str, list] = {name: [] for name in types}
            for i, t in zip(ids, texts, strict=True):
                words = words_of(t)
                spans, held = set(), set()
                for at in [p for p, w in enumerate(words) if w in index]:
                    for place, wanted, items_with_it in index[words[at]]:
                        start, end = at - place, at - place + len(wanted)
                        if start >= 0 and end <= len(words) and words[start:end] == wanted:
                            spans.add((start, end))
                            held.update(items_with_it)
                row = (i, xxhash.xxh64_intdigest((t or "").encode()) - (1 << 63), len(words), [s for s, _ in spans], [e for _, e in spans], list(held))
                for name, value in zip(types, row, strict=True):
                    out[name].append(value)
            yield out

    kind = dict(docs.dtypes)[doc_id].replace("bigint", "long")
    types = {"doc": kind, "digest": "long", "n_words": "long", "starts": "array<int>", "ends": "array<int>", "items": "array<string>"}
    return map_texts(docs, find, types, doc_id, text)


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, starts, ends, items``.

    ``starts`` and ``ends`` are the word positions of every benchmark window in the text, ``items`` the ids (as text)
    whose windows occur. Items with fewer than ``window`` words count as one window. Null and empty texts have no words
    and hold nothing. Items with a null id add their spans but are not listed in ``items``; repeated items count once. Repeated rows are handled one by one."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("passage")).where("passage is not null").distinct()
    size = items.agg(F.sum(F.length("passage"))).first()[0] or 0
    blocks = 1 + size // block_chars
    of_block = F.pmod(F.xxhash64("passage", "item"), F.lit(blocks))
    found = [scan_block(docs, doc_id, text, [tuple(r) for r in items.where(of_block == k).collect()], window) for k in range(blocks)]
    result, others = found[0], [f.where(F.size("starts") > 0) for f in found[1:]]
    if others:
        more = reduce(DataFrame.union, others).groupBy(F.col("doc").alias("more_doc"), F.col("digest").alias("more_digest")).agg(*[F.flatten(F.collect_list(c)).alias(f"more_{c}") for c in ("starts", "ends", "items")])
        result = result.join(more, F.col("doc").eqNullSafe(F.col("more_doc")) & (F.col("digest") == F.col("more_digest")), "left").withColumns(
            {c: F.when(F.col(f"more_{c}").isNull(), F.col(c)).otherwise(F.concat(c, f"more_{c}")) for c in ("starts", "ends", "items")})
    return result.select(F.col("doc").alias(doc_id), "n_words", "starts", "ends", F.array_sort(F.array_distinct("items")).alias("items"))


def words_hit(starts: str = "starts", ends: str = "ends"):
    """Number of distinct word positions that the spans cover."""
    return F.size(F.array_distinct(F.flatten(F.zip_with(starts, ends, lambda a, b: F.sequence(a, b - 1))))).cast("long")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of ``benchmark``, and which items they come from."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    hits = benchmark_hits(docs, read_table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", words_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("starts") > 0).alias("contaminated"),
    )
