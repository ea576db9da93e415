"""The corpus queries, from table to digest columns, against plain Python over the tables with odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer

from quadrante.llm import decontamination, language, lines, packing, personal, quality, secrets, sharding, simhash, toxicity

BLANKS = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(odd) -> dict[int, str | None]:
    table = pd.read_parquet(os.path.join(odd, "documents.parquet"))
    found = {int(k): v for k, v in zip(table.doc_id, table.text)}
    assert len(found) == len(table) and None in found.values()
    return found


def by_document(query, spark, folder, columns) -> dict[int, tuple]:
    rows = query(spark, folder).select("doc_id", *columns).collect()
    found = {r["doc_id"]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_line_dedup(spark, odd, texts):
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    owners = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            owners[key(line)].add(doc)

    def expected(doc: int, text: str | None) -> tuple:
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 10 or min(owners[key(x)]) == doc]
        return len(every), len(every) - len(kept), digest("\n".join(kept))

    assert by_document(lines.line_dedup, spark, odd, ["n_lines", "n_dropped", "kept_sha256"]) == {d: expected(d, t) for d, t in texts.items()}


def test_quality_measures(spark, odd, texts):
    def expected(text: str | None) -> tuple:
        text = text or ""
        words, every = WORD.findall(text), text.split("\n")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        again = sum(1 for x, n in Counter(x for x in every if WORD.search(x)).items() for _ in range(n - 1))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), again, len(repeated), failed

    found = by_document(quality.quality_verdicts, spark, odd, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"])
    assert {d: r[:-1] for d, r in found.items()} == {d: expected(t) for d, t in texts.items()}
    assert not any(r[-1] for r in found.values() if r[-2]) and any(r[-1] for r in found.values())


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits))) % 10 == 0


def number(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


SECRETS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
}
PERSONAL = {
    "email": (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
    "ip": (re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(int(x) < 256 for x in m[0].split("."))),
    "card": (re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda m: 14 <= len(number(m)) <= 19 and luhn(number(m))),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 10 <= len(number(m)) <= 15),
}


@pytest.mark.parametrize("query, kinds", [(secrets.secret_findings, SECRETS), (personal.personal_data, PERSONAL)], ids=["secrets", "personal"])
def test_spans(spark, odd, texts, query, kinds):
    def expected(text: str | None) -> tuple:
        spans = sorted((m.start(), place, kind, m.end()) for place, (kind, (pattern, valid)) in enumerate(kinds.items()) for m in pattern.finditer(text or "") if valid(m))
        counts = Counter(kind for _, _, kind, _ in spans)
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        return *[counts[k] for k in kinds], digest(",".join(base)), set(base)

    found = by_document(query, spark, odd, [*[f"n_{k}" for k in kinds], "base_sha256", "spans"])
    right = {d: expected(t) for d, t in texts.items()}
    assert {d: r[:-1] for d, r in found.items()} == {d: r[:-1] for d, r in right.items()}
    assert all(right[d][-1] <= set(r[-1].split(",")) for d, r in found.items()) and any(r[-1] for r in right.values())


def test_near_duplicate_groups(spark, odd, texts):
    def fingerprint(text: str | None) -> int:
        words = WORD.findall((text or "").translate(LOWER))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], dtype=np.uint64)
        return sum(1 << k for k in range(64) if 2 * int(((hashes >> np.uint64(k)) & np.uint64(1)).sum()) > len(hashes))

    prints = {d: fingerprint(t) for d, t in texts.items()}
    label = {p: min(d for d in prints if prints[d] == p) for p in set(prints.values())}
    linked = [(a, b) for a in label for b in label if a < b and (a ^ b).bit_count() <= 2]
    while any(label[a] != label[b] for a, b in linked):
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    assert by_document(simhash.simhash_components, spark, odd, ["fingerprint", "component_id"]) == {d: (f"{p:016x}", label[p]) for d, p in prints.items()}


def test_benchmark_passages(spark, odd, texts):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    cut = lambda words, n: [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
    items = defaultdict(set)
    benchmark = pd.read_parquet(os.path.join(odd, "benchmark.parquet"))
    for item, text in zip(benchmark.item_id, benchmark.text):
        words = split(text)
        for window in cut(words, min(10, len(words))) if words else []:
            items[window].add(str(item))

    def expected(text: str | None) -> tuple:
        words, hit, found = split(text), set(), set()
        for n in {len(w) for w in items}:
            for i, window in enumerate(cut(words, n)):
                if window in items:
                    hit |= set(range(i, i + n))
                    found |= items[window]
        return len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit)

    right = {d: expected(t) for d, t in texts.items()}
    assert any(r[-1] for r in right.values())
    assert by_document(decontamination.benchmark_contamination, spark, odd, ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]) == right


def test_packed_sequences(spark, odd, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(spark, odd).toPandas()
    ids = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for d, t in texts.items()}
    assert set(pieces.doc_id) == set(ids)
    for doc, rows in pieces.sort_values("start").groupby("doc_id"):
        assert (rows.start == rows.length.cumsum() - rows.length).all() and rows.length.sum() == len(ids[doc]) and (rows.doc_tokens == len(ids[doc])).all()
        assert all(r.ids_crc32 == crc32(np.array(ids[doc][r.start:r.start + r.length], dtype="<u4").tobytes()) for r in rows.itertuples())
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert (rows.offset == rows.length.cumsum() - rows.length).all() and rows.length.sum() <= 1024
    assert pieces.length.sum() > 0.95 * 1024 * pieces.sequence_id.nunique()


def test_shards(spark, odd, texts):
    found = sharding.shard_documents(spark, odd).toPandas()
    size = {d: (len((t or "").encode()) + 16, crc32((t or "").encode())) for d, t in texts.items()}
    assert dict(zip(found.doc_id, zip(found["size"], found.text_crc32))) == size
    counts = found.groupby("shard").slot.agg(lambda s: sorted(s) == list(range(len(s))))
    assert counts.all() and set(found.shard) == set(range(40)) and set(found.law) == {"rows"}
    rows = found.groupby("shard").doc_id.count()
    assert rows.max() - rows.min() <= 1


@pytest.mark.parametrize("query, parts, left", [(language.document_languages, 4, 2), (toxicity.toxicity_scores, 5, 0)], ids=["language", "toxicity"])
def test_classifiers_score_every_document(spark, odd, texts, query, parts, left):
    found = query(spark, odd).toPandas().set_index("doc_id")
    assert set(found.index) == set(texts) and found.score.between(0, 1).all()
    assert all(held == (crc32(str(doc).encode()) % parts == left) for doc, held in found.held_out.items())
    if "predicted" in found:
        assert (found.predicted == (found.score >= 0.5)).all()
    else:
        assert all(found.lang_pred[d] == "und" for d, t in texts.items() if not t)
        table = pd.read_parquet(os.path.join(odd, "documents.parquet")).set_index("doc_id")
        known = found[found.held_out & (found.lang_pred != "und")].join(table.lang).dropna(subset=["lang"])
        assert (known.lang_pred == known.lang).mean() > 0.95
