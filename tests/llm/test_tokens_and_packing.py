"""Token counts and packed sequences: exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from array import array

from tokenizers import Tokenizer

from quadrante.llm.lengths import encoded_lengths, length_histogram, limit_table, tokens_within
from quadrante.llm.packing import OpenWindows, cut_documents, pack
from quadrante.llm.tokens import encoder

ODD_TEXTS = [None, "", " ", "a  b", "a \n b\n\n", "it's 12 o'clock, isn't it?", "é ñ 漢字", "ends with <|endoftext|> spelled out", "\x1c\x1dx", "word " * 3000]


def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_vocabulary_file():
    encode, tokenizer, rng = encoder(os.environ["TOKENIZER_DIR"]), reference(), random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice(" \n\tabcABC'1é.#") for _ in range(60)) for _ in range(300)]
    assert all(encode(t) == tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts)


def test_limits_match_direct_counts(table):
    docs = table(*enumerate(ODD_TEXTS * 2), *[(k, "x " * k) for k in range(100, 130)], (7, "y " * 9000))
    lengths = [r["n_tokens"] for r in encoded_lengths(docs).collect()]
    limits = limit_table(length_histogram(encoded_lengths(docs)))
    for row in limits.collect():
        limit = row["n_tokens"]
        assert row["docs_longer"] == sum(n > limit for n in lengths) and row["tokens_longer"] == sum(n for n in lengths if n > limit)
        assert row["tokens_kept"] == sum(min(n, limit) for n in lengths) and row["tokens_total"] == sum(lengths)
        assert abs(row["quantile"] - sum(n <= limit for n in lengths) / len(lengths)) < 1e-12
    assert tuple(tokens_within(limits, 111).first()) == (sum(n > 111 for n in lengths), sum(min(n, 111) for n in lengths))
    assert limit_table(length_histogram(encoded_lengths(docs.where("false")))).count() == 0


def test_the_tightest_window_is_found():
    rng, tree, rooms = random.Random(2), OpenWindows(50), []
    for step in range(3000):
        if rng.random() < 0.5:
            rooms.append(rng.randint(1, 50))
            tree.add(step, rooms[-1])
        wanted = rng.randint(1, 50)
        fits = [r for r in rooms if r >= wanted]
        found = tree.take_tightest(wanted)
        assert (found[1] if found else None) == (min(fits) if fits else None)
        if fits:
            rooms.remove(min(fits))


def test_packed_sequences_hold_every_token_once(table):
    texts = dict(enumerate(ODD_TEXTS + [f"text {k} " * (k % 90) for k in range(300)]))
    rows = pack(cut_documents(table(*texts.items()))).collect()
    tokenizer = reference()
    for doc, text in texts.items():
        pieces = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [i for p in pieces for i in p["ids"]] == ids and {p["doc_tokens"] for p in pieces} == {len(ids)}
        assert all(p["ids_crc32"] == zlib.crc32(array("I", p["ids"]).tobytes()) for p in pieces)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024 and sum(ends.values()) > 0.9 * 1024 * (len(ends) - 8)


def test_repeated_rows_are_packed_twice(table):
    docs = table((1, "same"), (1, "same"), (None, "no id"))
    assert pack(cut_documents(docs)).count() == 3
    assert pack(cut_documents(docs.where("false"))).count() == 0
