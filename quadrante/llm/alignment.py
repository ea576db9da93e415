"""Alignment of two tokenizations of one text, and how often each two tokens meet in the corpus.

Both tokenizers cut the same bytes. Dictionaries from each token's end to its index are intersected as hash sets; the common
ends, sorted, slice both id lists into groups, and inside a group every two tokens with common bytes are linked.

How often a pair is linked is counted over all documents. The table of pairs grows with the corpus, so no task holds it: documents
are handled in bundles, a bundle counts its distinct pairs once, and it gets back the corpus-wide figures of those pairs only."""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import accumulate, count

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrante.llm.common import map_texts
from quadrante.llm.tokens import WIDE_SPACE, plain_encoder, token_ranks, tokenizer_folder
from quadrante.session import materialize
from quadrante.sources.tables import read_table

#: Links of one bundle of documents, unless a single document has more.
BUNDLE_LINKS = 1 << 20
#: A pair is one number: the first id in the high half, the second in the low half.
HALF = 32

#: Tokens of each side that are looked at together; more if they have no common end.
WINDOW = 1 << 16
#: Words that an aligner remembers at once.
KNOWN_WORDS = 700_000


class Tokens:
    """A vocabulary: ``encode`` gives the ids of a text (the second one's also those of a list of texts), ``pieces[id]`` the bytes that a token stands for."""

    def __init__(self, encode: Callable[[str], list[int]], pieces: list[bytes]) -> None:
        self.encode, self.pieces = encode, pieces
        self.sizes = list(map(len, pieces))


@lru_cache(maxsize=2)
def vocabularies(folder: str) -> tuple[Tokens, Tokens]:
    """The byte-level vocabulary, which reads a text with a blank before it, and the sentence-piece one, which adds that blank itself.

    The strings of special tokens are plain text to both."""
    import sentencepiece

    ranks = token_ranks(folder)
    plain = plain_encoder(folder)
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    pieces = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("\u2581", " ").encode() for i in range(model.get_piece_size())]
    return Tokens(lambda text: plain(" " + text), sorted(ranks, key=ranks.get)), Tokens(partial(model.encode, num_threads=1), pieces)


def common_ends(a: list[int], b: list[int], first: Tokens, second: Tokens) -> tuple[list[int], list[int]]:
    """Where tokens of both sides end at one byte, as the numbers of tokens up to there on either side, in order."""
    sizes, others = first.sizes, second.sizes
    ends = dict(zip(accumulate([sizes[x] for x in a]), count(1)))
    other_ends = dict(zip(accumulate([others[y] for y in b]), count(1)))
    common = sorted(ends.keys() & other_ends.keys())
    return [ends[e] for e in common], [other_ends[e] for e in common]


def links_of(a: list[int], b: list[int], first: Tokens, second: Tokens) -> list[int]:
    """Every two tokens of a group that have bytes in common, as pairs."""
    if len(a) == 1:
        return [a[0] << HALF | y for y in b]
    if len(b) == 1:
        return [x << HALF | b[0] for x in a]
    links, k, m = [], 0, 0
    ahead = first.sizes[a[0]] - second.sizes[b[0]]
    while True:
        links.append(a[k] << HALF | b[m])
        if not ahead:
            return links
        if ahead < 0:
            k += 1
            ahead += first.sizes[a[k]]
        else:
            m += 1
            ahead -= second.sizes[b[m]]


#: Tokens of the first side, the written form and the packed links of a stretch of text.
Part = tuple[int, str, bytes]


class Aligner:
    """Aligns texts, and remembers the words it has seen.

    No token of either side goes beyond the blank before a word, if blanks stand alone. So every word is a slice of its own, and each distinct word
    is aligned once. Other texts are aligned as a whole."""

    def __init__(self, first: Tokens, second: Tokens) -> None:
        self.first, self.second, self.known = first, second, {}
        self.by_word = not any(b" " in piece.lstrip(b" ") for piece in second.pieces)

    def part(self, a: list[int], b: list[int], ends: list[int], others: list[int]) -> Part:
        """The groups that end at ``ends`` in ``a`` and at ``others`` in ``b``."""
        written: list[str] = []
        links: list[int] = []
        i = j = 0
        for k, m in zip(ends, others):
            if k - i == m - j == 1:
                x, y = a[i], b[j]
                written.append(f"{x}|{y}")
                links.append(x << HALF | y)
            else:
                x, y = a[i:k], b[j:m]
                written.append(",".join(map(str, x)) + "|" + ",".join(map(str, y)))
                links += links_of(x, y, self.first, self.second)
            i, j = k, m
        return i, ";".join(written), array("q", links).tobytes()

    def spelt(self, text: str, b: list[int]) -> bool:
        """Whether the tokens ``b`` spell ``text`` with a blank before it."""
        pieces = self.second.pieces
        return b"".join([pieces[x] for x in b]) == b" " + text.encode()

    def whole(self, text: str) -> Iterator[Part | None]:
        """The parts of a text; null if the second vocabulary changes it. Long texts are cut window by window to bound memory."""
        b = self.second.encode(text)
        if not self.spelt(text, b):
            yield None
            return
        a, i, j, width = self.first.encode(text), 0, 0, WINDOW
        while i < len(a):
            x, y = a[i : i + width], b[j : j + width]
            ends, others = common_ends(x, y, self.first, self.second)
            width = WINDOW if ends else 2 * width
            if ends:
                yield self.part(x, y, ends, others)
                i, j = i + ends[-1], j + others[-1]

    def words(self, words: list[str]) -> list[Part | None]:
        """One part for each word."""
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = list({w for w in words if w not in known})
        for word, b in zip(new, self.second.encode(new)):
            if self.spelt(word, b):
                a = self.first.encode(word)
                known[word] = self.part(a, b, *(([len(a)], [len(b)]) if len(a) == 1 or len(b) == 1 else common_ends(a, b, self.first, self.second)))
            else:
                known[word] = None
        return [known[word] for word in words]

    def parts(self, text: str) -> Iterator[list[Part | None]]:
        if not self.by_word or text[-1].isspace() or WIDE_SPACE.search(" " + text):
            yield from ([part] for part in self.whole(text))
            return
        words = text.split(" ")
        for start in range(0, len(words), WINDOW):
            yield self.words(words[start : start + WINDOW])

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray]:
        """Tokens on both sides, groups, the SHA-256 of their written form, and all links.

        Groups are written ``a1,a2|b1;a3|b2,b3``. Texts without tokens, and those that the second vocabulary changes, give zeros, an
        empty string and no links."""
        nothing = 0, 0, 0, "", np.zeros(0, np.int64)
        if not text:
            return nothing
        digest, links, n_a, n_groups = hashlib.sha256(), [], 0, 0
        for parts in self.parts(text):
            if None in parts:
                return nothing
            written = ";".join([p[1] for p in parts])
            digest.update((";" * (n_groups > 0) + written).encode())
            n_a, n_groups = n_a + sum([p[0] for p in parts]), n_groups + written.count(";") + 1
            links.append(np.frombuffer(b"".join([p[2] for p in parts]), np.int64))
        found = np.concatenate(links)
        # Inside a group every further token of either side adds one link.
        return n_a, len(found) + n_groups - n_a, n_groups, digest.hexdigest(), found


@lru_cache(maxsize=1)
def aligner(folder: str) -> Aligner:
    """One aligner for all tasks of a process, so that its words are remembered."""
    return Aligner(*vocabularies(folder))


def aligned_documents(docs: DataFrame, doc_id: str, text: str, tokenizers: str | None) -> DataFrame:
    """One row per row of ``docs`` with its figures, its bundle and its links.

    ``links`` are positions in the sorted distinct pairs of the bundle. The bundle's first row has these ``pairs`` and their ``times``."""
    folder = tokenizer_folder(tokenizers)
    types = {"doc": dict(docs.dtypes)[doc_id].replace("bigint", "long"), "bundle": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "groups_sha256": "string",
             "links": "binary", "pairs": "binary", "times": "binary"}

    def work(batches):
        align = aligner(folder).align
        bundle, waiting, held = TaskContext.get().partitionId() << HALF, [], 0
        for ids, texts in batches:
            for i, t in zip(ids, texts, strict=True):
                waiting.append((i, *align(t)))
                held += len(waiting[-1][-1]) + 1
                if held >= BUNDLE_LINKS:
                    yield bundled(bundle, waiting)
                    bundle, waiting, held = bundle + 1, [], 0
        if waiting:
            yield bundled(bundle, waiting)

    def bundled(bundle, rows):
        pairs, places, times = np.unique(np.concatenate([r[-1] for r in rows]), return_inverse=True, return_counts=True)
        places = places.astype(np.min_scalar_type(len(pairs)))
        cuts = np.cumsum([len(r[-1]) for r in rows])[:-1]
        none = [None] * (len(rows) - 1)
        columns = [list(c) for c in list(zip(*rows, strict=True))[:-1]]
        return dict(zip(types, [columns[0], [bundle] * len(rows), *columns[1:], [p.tobytes() for p in np.split(places, cuts)],
                                [pairs.tobytes(), *none], [times.astype(np.int64).tobytes(), *none]], strict=True))

    return map_texts(docs, work, types, doc_id, text)


def pair_counts(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``bundle, pair, times`` of every bundle, and ``pair, n, best`` of the corpus.

    ``n`` is how many links join the two tokens, ``best`` whether no first token is linked more often with the same second one."""

    def unpack(batches):
        for bundles, pairs, times in batches:
            for bundle, p, t in zip(bundles, pairs, times, strict=True):
                yield {"bundle": np.full(len(p) // 8, bundle), "pair": np.frombuffer(p, np.int64), "times": np.frombuffer(t, np.int64)}

    held = materialize(map_texts(aligned.where("pairs is not null"), unpack, {"bundle": "long", "pair": "long", "times": "long"}, "bundle", "pairs", "times"))
    counts = held.groupBy("pair").agg(F.sum("times").alias("n"))
    second = F.col("pair").bitwiseAND((1 << HALF) - 1)
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return held, materialize(counts.join(most, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def align_tokenizers(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizers: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Two tables: the alignment of each row of ``docs``, and the token pairs of the corpus.

    The first has ``doc_id, n_a, n_b`` (tokens on both sides), ``n_groups, n_links, n_best`` (links to the first token that is the second one's
    commonest partner in the corpus, ties included), ``count_sum`` (corpus counts summed over the links) and ``groups_sha256``. The second
    has ``a, b, n, best``. Null and empty texts, and texts that the second vocabulary does not spell exactly, have zeros. Rows
    that repeat, or have no id, are aligned and counted one by one."""
    aligned = materialize(aligned_documents(docs, doc_id, text, tokenizers))
    held, counts = pair_counts(aligned)
    known = held.join(counts, "pair").select("bundle", "pair", "n", "best")
    kind = dict(aligned.dtypes)["doc"]

    def look_up(rows, pairs):
        pairs = pairs.sort_values("pair")
        n, best = pairs["n"].to_numpy(np.int64), pairs["best"].to_numpy(np.int64)
        links = [np.frombuffer(x, np.min_scalar_type(len(pairs))) for x in rows["links"]]
        rows["n_links"], rows["n_best"], rows["count_sum"] = list(map(len, links)), [best[x].sum() for x in links], [n[x].sum() for x in links]
        return rows[["doc", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]]

    figures = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    found = aligned.drop("pairs", "times").groupBy("bundle").cogroup(known.groupBy("bundle")).applyInPandas(look_up, f"doc {kind}, {figures}")
    ids = [F.shiftright("pair", HALF).cast("int").alias("a"), F.col("pair").bitwiseAND((1 << HALF) - 1).cast("int").alias("b")]
    return found.withColumnRenamed("doc", doc_id), counts.select(*ids, "n", "best")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the two tokenizations of every text of ``documents``."""
    return align_tokenizers(read_table(spark, folder, "documents", ["doc_id", "text"]))[0]
