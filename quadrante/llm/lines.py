"""Removal of lines that repeat across documents.

Two scans of the texts and two Bloom filters. The first scan marks the hash of every line in a once-seen filter,
and in a twice-seen filter where the once-seen bits were set before. The second scan tests each line
against the twice-seen filter: only lines that may repeat leave their task. For those, an exact
aggregation by the line itself confirms the repeat and picks the document that keeps it."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrante.llm.common import free_name, map_texts
from quadrante.session import materialize
from quadrante.sources.tables import read_table

#: Bits of each filter, 32 MB. More lines than this fill the filters up, which makes more lines suspects; it never changes a result.
FILTER_BITS = 1 << 28
SEGMENT_BITS = 1 << 17
SEEN_TWICE = np.uint32(1 << 31)


def line_key(line: bytes) -> bytes:
    """The form in which UTF-8 lines are compared: ASCII blanks stripped, A-Z lower-cased."""
    return line.strip().lower()


def long_enough(key: bytes, shortest: int) -> bool:
    """Whether a key has ``shortest`` code points; each takes one to four bytes."""
    return len(key) >= shortest and (len(key) >= 4 * shortest or len(key.decode()) >= shortest)


def key_hash(key: bytes) -> int:
    """Signed 64-bit hash of a key."""
    return xxhash.xxh64_intdigest(key) - (1 << 63)


def keys_of(text: str | None, shortest: int) -> set[bytes]:
    """Distinct keys of at least ``shortest`` code points in a text."""
    return {key for key in map(line_key, (text or "").encode().split(b"\n")) if long_enough(key, shortest)}


def bit_positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two filter positions for each hash, shape (2, n)."""
    plain = hashes.astype(np.int64).view(np.uint64)
    return np.stack([plain % np.uint64(bits), (plain >> np.uint64(32)) % np.uint64(bits)]).astype(np.int64)


def twice_seen_filter(docs: DataFrame, doc_id: str, text: str, shortest: int, bits: int) -> bytes:
    """The packed twice-seen filter over all lines: ``bits / 8`` bytes whatever the corpus size.

    Each task sends four bytes for each bit it sets, grouped by filter segment; tasks that own a segment fold
    them into its once-seen and twice-seen bits."""

    def mark(batches):
        found = [np.zeros(0, np.int64)]
        for _, texts in batches:
            found.append(np.array([key_hash(k) for t in texts for k in keys_of(t, shortest)], np.int64))
        places, counts = np.unique(bit_positions(np.concatenate(found), bits), return_counts=True)
        marks = (places % SEGMENT_BITS).astype(np.uint32) | np.where(counts > 1, SEEN_TWICE, np.uint32(0))
        segments, starts = np.unique(places // SEGMENT_BITS, return_index=True)
        yield {"segment": segments.tolist(), "marks": [m.tobytes() for m in np.split(marks, starts[1:])][: len(segments)]}

    def fold(batches):
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for segments, marks in batches:
            for segment, packed in zip(segments, marks, strict=True):
                mark = np.frombuffer(packed, np.uint32)
                place = mark & ~SEEN_TWICE
                first = once.setdefault(segment, np.zeros(SEGMENT_BITS, bool))
                again = twice.setdefault(segment, np.zeros(SEGMENT_BITS, bool))
                again[place[first[place] | (mark >= SEEN_TWICE)]] = True
                first[place] = True
        kept = [s for s in twice if twice[s].any()]
        yield {"segment": kept, "bits": [np.packbits(twice[s], bitorder="little").tobytes() for s in kept]}

    marks = map_texts(docs, mark, {"segment": "int", "marks": "binary"}, doc_id, text)
    segments = map_texts(marks.repartition("segment"), fold, {"segment": "int", "bits": "binary"}, "segment", "marks")
    whole = bytearray(bits // 8)
    for row in segments.toLocalIterator():
        start = row["segment"] * SEGMENT_BITS // 8
        whole[start : start + SEGMENT_BITS // 8] = row["bits"]
    return bytes(whole)


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shortest: int = 10, bits: int = FILTER_BITS) -> DataFrame:
    """``doc_id, keys``: hashes of the line keys that each document has to give up.

    A key is given up by every document that holds it but the one with the smallest id."""
    seen = docs.sparkSession.sparkContext.broadcast(twice_seen_filter(docs, doc_id, text, shortest, bits))

    def suspects(batches):
        twice = np.frombuffer(seen.value, np.uint8)
        for ids, texts in batches:
            held = [(i, k, key_hash(k)) for i, t in zip(ids, texts, strict=True) if i is not None for k in keys_of(t, shortest)]
            place = bit_positions(np.array([h for _, _, h in held], np.int64), bits)
            may = ((twice[place >> 3] >> (place & 7).astype(np.uint8)) & 1).all(axis=0)
            out = [row for row, repeats in zip(held, may, strict=True) if repeats]
            yield {"doc": [r[0] for r in out], "line": [r[1] for r in out], "key": [r[2] for r in out]}

    held = materialize(map_texts(docs, suspects, {"doc": dict(docs.dtypes)[doc_id].replace("bigint", "long"), "line": "binary", "key": "long"}, doc_id, text))
    owners = materialize(held.groupBy("key", "line").agg(F.min("doc").alias("owner"), F.max("doc").alias("last"))
              .where("owner < last").select(F.col("key").alias("of_key"), F.col("line").alias("of_line"), "owner"))
    lost = held.join(owners, (F.col("key") == F.col("of_key")) & (F.col("line") == F.col("of_line")) & (F.col("doc") > F.col("owner")))
    return lost.groupBy("doc").agg(F.collect_set("key").alias("keys"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shortest: int = 10, bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with repeated lines removed from the text, and ``n_lines`` (before) and ``n_dropped``.

    Lines whose key has at least ``shortest`` code points and occurs in two or more documents stay only in the
    document with the smallest id, every time they occur there. A repeat inside one document is none. Null and
    empty texts are one empty line and come back empty. Rows with a null id keep all lines and make no
    other document lose one; rows that share an id count as one document. Columns of ``docs`` named ``n_lines``
    or ``n_dropped`` are replaced; all others pass through."""
    lost = repeated_lines(docs, doc_id, text, shortest, bits)
    of, keys, out = (free_name(docs, name) for name in ("lost_doc", "lost_keys", "cleaned"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def clean(texts, dropped):
        import pandas as pd

        rows = []
        for t, gone in zip(texts, dropped, strict=True):
            text = t or ""
            if gone is None:
                rows.append((text, text.count("\n") + 1, 0))
                continue
            lines, gone = text.encode().split(b"\n"), set(gone)
            kept = [x for x in lines if not long_enough(key := line_key(x), shortest) or key_hash(key) not in gone]
            rows.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    joined = docs.join(lost.select(F.col("doc").alias(of), F.col("keys").alias(keys)), F.col(f"`{doc_id}`") == F.col(of), "left")
    done = joined.withColumn(out, clean(F.col(f"`{text}`"), F.col(keys)))
    return done.withColumns({text: F.col(f"{out}.text"), "n_lines": F.col(f"{out}.n_lines"), "n_dropped": F.col(f"{out}.n_dropped")}).drop(of, keys, out)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines removed from ``documents``: line counts and the hash of what stays, per document."""
    done = drop_repeated_lines(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
