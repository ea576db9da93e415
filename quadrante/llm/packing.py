"""Packing of tokenized documents into fixed-length training sequences.

Documents longer than a sequence are first cut into full windows. What remains of each document is placed by
best-fit decreasing: pieces in order of falling length, each into the open window with the least room that still
takes it. A segment tree indexed by remaining capacity finds that window in a logarithmic number of steps.
Every partition packs its own share of the pieces, so no task sees them all."""

from __future__ import annotations

import zlib
from array import array

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrante.llm.common import map_texts
from quadrante.llm.tokens import encoder, tokenizer_folder
from quadrante.sources.tables import read_table

CAPACITY = 1024
END_OF_DOCUMENT = 0
PIECE = {"doc_id": "long", "start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long"}
PLACE = {"sequence_id": "long", "offset": "long"}
#: Sequences of one partition are numbered from its own multiple of this.
SEQUENCES_PER_PARTITION = 1 << 33


class OpenWindows:
    """Windows with room left, found by how much room: a segment tree whose leaf c counts the windows with c tokens free."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room of at least ``length``."""
        node = self.leaves + length
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1


def cut_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY, with_ids: bool = True, tokenizers: str | None = None) -> DataFrame:
    """Pieces of at most ``capacity`` token ids: full windows from the start of a document, then what is left.

    Each document is its ids and one end mark, so null and empty texts are one piece with the mark alone. Columns:
    ``doc_id, start, length, ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens`` and, unless
    ``with_ids`` is false, ``ids``."""
    folder = tokenizer_folder(tokenizers)

    def cut(batches):
        encode = encoder(folder)
        for doc_ids, texts in batches:
            out: dict[str, list] = {name: [] for name in types}
            for i, t in zip(doc_ids, texts, strict=True):
                ids = encode(t)
                ids.append(END_OF_DOCUMENT)
                packed = memoryview(array("I", ids)).cast("B")
                for start in range(0, len(ids), capacity):
                    length = min(capacity, len(ids) - start)
                    for name, value in zip(PIECE, (i, start, length, zlib.crc32(packed[4 * start : 4 * (start + length)]), len(ids)), strict=True):
                        out[name].append(value)
                    if with_ids:
                        out["ids"].append(ids[start : start + length])
            yield out

    types = PIECE | {"doc_id": dict(docs.dtypes)[doc_id].replace("bigint", "long")} | ({"ids": "array<int>"} if with_ids else {})
    return map_texts(docs, cut, types, doc_id, text)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (as :func:`cut_documents` returns them) with ``sequence_id`` and ``offset``.

    Pieces lie in a sequence without gaps from offset 0, and none holds more than ``capacity`` tokens. Pieces are
    dealt out by document and position and sorted inside each partition, so a task that runs again
    gives the same sequences. Repeated rows are separate pieces. An empty table gives an empty one."""
    types = {name: kind.replace("bigint", "long") for name, kind in pieces.dtypes} | PLACE

    def place(batches):
        first = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        opened, windows = 0, OpenWindows(capacity)
        for columns in batches:
            out = dict(zip(types, [*columns, [], []], strict=True))
            for length in out["length"]:
                window, room = windows.take_tightest(length) or (opened, capacity)
                opened += window == opened
                if room > length:
                    windows.add(window, room - length)
                out["sequence_id"].append(first + window)
                out["offset"].append(capacity - room)
            yield out

    dealt = pieces.repartition("doc_id", "start").sortWithinPartitions(F.desc("length"), "doc_id", "start", "ids_crc32")
    return map_texts(dealt, place, types, *pieces.columns)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences of 1024 tokens."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return pack(cut_documents(docs, with_ids=False))
