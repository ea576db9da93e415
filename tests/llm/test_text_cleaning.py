"""Line dedup, quality rules and benchmark decontamination against brute force on made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from quadrante.llm.decontamination import benchmark_hits, words_hit
from quadrante.llm.lines import drop_repeated_lines
from quadrante.llm.quality import judge_quality, keep_good_documents, learn_cutoffs, measure, provably_rare, repeated_words

LONG = "a line that is long enough"


def kept_by_hand(rows):
    key = lambda line: re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    lost = lambda doc, line: len(key(line)) >= 10 and len(holders[key(line)]) > 1 and doc != min(holders[key(line)])
    return {(doc, "\n".join(x for x in (text or "").split("\n") if not lost(doc, x))) for doc, text in rows}


def test_repeated_lines_match_brute_force(table):
    rows = [(1, None), (2, ""), (3, f"{LONG}\n{LONG}\nshort"), (4, f"  {LONG.upper()}\t\nshort\nown words of four"), (5, "short\nshort"),
            (6, f"{LONG}\n" * 40), (7, "éééééééééé\nx"), (8, "ééééééééé\nÉÉÉÉÉÉÉÉÉÉ"), (9, "éééééééééé "), (10, "ééééééééé"), (11, "alone, twice here\nalone, twice here")]
    rng = random.Random(1)
    rows += [(100 + k, "\n".join(f"shared sentence {rng.randrange(30)}" for _ in range(rng.randrange(6)))) for k in range(60)]
    done = drop_repeated_lines(table(*rows), bits=1 << 20)
    found = done.collect()
    assert {(r["doc_id"], r["text"]) for r in found} == kept_by_hand(rows)
    assert all(r["n_lines"] - r["n_dropped"] >= 0 and r["keys"] == "k" for r in found) and len(found) == len(rows)


def test_a_full_filter_changes_nothing(table):
    rows = [(k, "\n".join(f"sentence number {k * j % 700}" for j in range(50))) for k in range(60)]
    assert {(r["doc_id"], r["text"]) for r in drop_repeated_lines(table(*rows), bits=1 << 17).collect()} == kept_by_hand(rows)


def test_null_ids_keep_their_lines_and_empty_tables_stay_empty(table):
    rows = {(r["doc_id"], r["text"]) for r in drop_repeated_lines(table((None, LONG), (2, LONG), (3, LONG))).collect()}
    assert rows == {(None, LONG), (2, LONG), (3, "")}
    assert drop_repeated_lines(table((1, "x")).where("false")).count() == 0


def test_repeated_words_match_brute_force():
    rng = random.Random(2)
    for _ in range(60):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(60))]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)}
        assert repeated_words(words) == len(covered)


def test_measures_of_odd_texts():
    assert measure(None) == measure("") == (0, 0, 0, 0, 0, 0, 1)
    assert measure("Ünï cödé#\n \nx\nx")[:4] == (4, 10, 1, 1)


def test_binomial_test_is_exact():
    from math import comb

    tail = sum(comb(40, k) * 0.1**k * 0.9 ** (40 - k) for k in range(2))
    assert provably_rare(1, 40, 0.1, tail * 1.0001) and not provably_rare(1, 40, 0.1, tail * 0.9999)
    assert not provably_rare(0, 0, 0.1, 0.5)


def quality_rows(n):
    rng = random.Random(3)
    clean = [(k, " ".join(f"w{rng.randrange(9999)}" for _ in range(40))) for k in range(n)]
    return clean, [(n + k, text.replace("w", "#$w")) for k, (_, text) in enumerate(clean[: n // 4])]


def test_certified_rules_drop_junk_and_keep_clean_text(spark, table):
    clean, junk = quality_rows(1200)
    labels = spark.createDataFrame([(i, 1) for i, _ in clean] + [(i, 0) for i, _ in junk] + [(None, 1), (5, None)], "doc_id long, quality int")
    docs = table(*clean, *junk, (90000, None), (None, clean[0][1]))
    kept = {r["doc_id"] for r in keep_good_documents(docs, labels).collect()}
    assert kept == {i for i, _ in clean} | {None}


def test_too_few_labels_reject_nothing(spark, table):
    clean, junk = quality_rows(40)
    labels = spark.createDataFrame([(i, 1) for i, _ in clean] + [(i, 0) for i, _ in junk], "doc_id long, quality int")
    assert all(r["kept"] for r in judge_quality(table(*clean, *junk), labels).collect())
    assert all(r["kept"] for r in judge_quality(table(*clean), labels.where("false")).collect())


def test_a_rule_that_costs_too_much_is_tightened_and_leaves_the_others_on(spark):
    """Of the good documents 4% have as many symbols as half of the bad ones; a third of the bad ones has more, the rest has capitals."""
    share = lambda symbols, capitals=0: {"symbols": symbols, "capitals": capitals, "repetition": 0, "repeated_lines": 0}
    good = [(k, "en", True, share(300 if k % 25 == 0 else 10)) for k in range(3000)]
    bad = [(3000 + k, "en", False, share(*[(300,), (300,), (300,), (600,), (600,), (10, 500)][k % 6])) for k in range(1200)]
    rows = spark.createDataFrame(good + bad, "doc long, stratum string, good boolean, shares map<string, int>")
    cutoffs = {r["rule"]: r["cutoff"] for r in learn_cutoffs(rows).collect()}
    assert set(cutoffs) == {"symbols", "capitals"} and 300 <= cutoffs["symbols"] < 600 and 0 <= cutoffs["capitals"] < 500


def hits_by_hand(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, covered, held = split(text), set(), set()
    for item, passage in items:
        wanted = split(passage)
        for i in range(max(1, len(wanted) - 9) if wanted else 0):
            run = wanted[i : i + 10]
            for j in range(len(words) - len(run) + 1):
                if words[j : j + len(run)] == run:
                    covered.update(range(j, j + len(run)))
                    held.update([] if item is None else [str(item)])
    return len(words), len(covered), sorted(held)


def test_benchmark_hits_match_brute_force(spark, table):
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice(["the", "The", "of", "a", "rare", "Één", "x9"]) for _ in range(n))
    items = [(k, some(rng.randrange(1, 14))) for k in range(2, 25)] + [(30, "only-two"), (31, None), (32, "!?"), (33, ""), (2, "second passage of one item")]
    texts = [(k, some(rng.randrange(80))) for k in range(40)] + [(50, None), (51, ""), (52, "so ONLY, two."), (53, items[0][1] + "\n" + items[3][1]), (53, "again")]
    texts += [(None, " ".join(t for _, t in items if t)), (None, "only two"), (None, "again")]
    items.append((None, "the of"))
    bench = spark.createDataFrame([(*i, "extra") for i in items], "item_id int, text string, doc string")
    by_id = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, *r[1:]))
    expected = by_id((i, *hits_by_hand(t, [x for x in items if x[1]])) for i, t in texts)
    for block in (1 << 20, 100):
        found = benchmark_hits(table(*texts), bench, block_chars=block).select("doc_id", "n_words", words_hit().alias("hit"), "items").collect()
        assert by_id(map(tuple, found)) == expected
    assert all(not r["items"] for r in benchmark_hits(table(*texts), bench.where("false")).collect())
