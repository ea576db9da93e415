"""Quality rules whose thresholds are certified to reject few good documents.

Each rule measures one kind of damage as a share between 0 and 1. Labelled documents are split in two halves. On
the first, every stratum and rule gets a ladder of cutoffs from strict to loose, and the ladders of a stratum are joined to
one that loosens one rule at a time. On the second, the holdout, an exact binomial test climbs it as long as all rules
together provably reject at most ``max_false_rejection`` of the good documents; the loosest setting that passes holds.
Testing in a fixed order and stopping at the first failure needs no correction. So that a rule that fails does not
switch off the others, there is one joined ladder per rule, on which that rule comes last, and the error probability is
divided by the number of rules and strata. A stratum with too few labels to prove anything gets no rules and keeps its
documents."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrante.llm.common import free_name
from quadrante.session import materialize
from quadrante.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEAT_WINDOW = 8
#: Documents below this many words, or with more than this percentage of repeated words, fail whatever their labels say.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_lines long"
#: Tables of one row per stratum are broadcast up to this many rows, a few hundred bytes each.
FEW_STRATA = 10_000
#: Steps of the share scale on which cutoffs lie.
STEPS = 1000
#: Cutoffs that a rule's ladder has at most, and how many bad documents must go for each good one, both as shares of their kind.
RUNGS, GOOD_WEIGHT = 9, 10
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_upper", "word_chars"),
    "repetition": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside runs of ``window`` words that occur twice or more, the first occurrence included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.uint64)
    with np.errstate(over="ignore"):
        mixed = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        hashes = np.zeros(n, np.uint64)
        for k in range(window):
            hashes = hashes * np.uint64(0xBF58476D1CE4E5B9) + mixed[k : k + n]
    order = np.sort(hashes)
    suspects = order[1:][order[1:] == order[:-1]]
    if not len(suspects):
        return 0
    places: dict[tuple[int, ...], list[int]] = {}
    for start in np.flatnonzero(np.isin(hashes, suspects)).tolist():
        places.setdefault(tuple(ids[start : start + window].tolist()), []).append(start)
    edges = np.zeros(len(words) + 1, np.int64)
    repeated = np.array([s for found in places.values() if len(found) > 1 for s in found], np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The numbers of MEASURES for one text; null counts as no words in one empty line."""
    text = text or ""
    plain = text.encode()
    words, lines = plain.split(), plain.split(b"\n")
    with_words = [x for x in lines if x and not x.isspace()]
    letters = b"".join(words)
    return (
        len(words), len(text) - (len(plain) - len(letters)), len(letters) - len(letters.translate(None, SYMBOLS)),
        len(with_words) - len(set(with_words)), repeated_words(words), len(letters) - len(letters.translate(None, CAPITALS)), len(lines),
    )


def quality_measures(text: Column) -> Column:
    """Struct of MEASURES for each text."""

    @F.pandas_udf(MEASURES)
    def measured(texts):
        import pandas as pd

        return pd.DataFrame([measure(t) for t in texts], columns=[m.split()[0] for m in MEASURES.split(", ")])

    return measured(text)


def base_failed(of: str) -> Column:
    """The fixed rules, on the struct column ``of``."""
    n = F.col(f"{of}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{of}.n_repeat_words") > MAX_REPEATED_PERCENT * n)


def shares(of: str) -> Column:
    """Map from rule to the document's share on that rule, in whole steps from 0 to STEPS."""
    pairs = []
    for rule, (part, whole) in RULES.items():
        share = F.floor(STEPS * F.col(f"{of}.{part}") / F.greatest(F.col(f"{of}.{whole}"), F.lit(1)))
        pairs += [F.lit(rule), F.least(share, F.lit(STEPS)).cast("int")]
    return F.create_map(*pairs)


def cutoff_ladder(bins, max_false_rejection: float):
    """Cutoffs of one stratum and rule from strict to loose, each with a larger gain than the one before.

    The gain is the share of bad documents above the cutoff less GOOD_WEIGHT times that of good ones. Every rung is the best
    cutoff that rejects at most some part of ``max_false_rejection``; among equals it is the middle of the range."""
    import pandas as pd

    good, bad = np.zeros(STEPS + 2), np.zeros(STEPS + 2)
    np.add.at(good, bins["step"], bins["good"])
    np.add.at(bad, bins["step"], bins["bad"])
    above = lambda x: (x.sum() - np.cumsum(x)) / max(x.sum(), 1)
    lost = above(good)
    gain = above(bad) - GOOD_WEIGHT * lost
    cutoffs, reached = [], 0.0
    for most in np.linspace(0, max_false_rejection, RUNGS):
        top = gain[lost <= most].max()
        if top > reached:
            best = np.flatnonzero((lost <= most) & (gain == top))
            cutoffs.append(int(best[len(best) // 2]))
            reached = top
    found = [(bins["stratum"].iloc[0], bins["rule"].iloc[0], cutoffs)] if cutoffs else []
    return pd.DataFrame(found, columns=["stratum", "rule", "cutoffs"])


def joint_ladder(depth: np.ndarray, heights: np.ndarray, good: np.ndarray, bad: np.ndarray, last: int) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """``gain, rungs, rejected`` of settings of all rules, from strict to loose; rule ``last`` is off until the others are set.

    Row i of ``depth`` says how many cutoffs of each rule, of ``heights``, the ``good[i]`` and ``bad[i]`` documents exceed. Each
    setting loosens one rule of the setting before, where that gains bad documents for the fewest good ones."""
    rungs, reached, ladder = np.zeros_like(heights), 0.0, []
    for open_rules in ([k for k in range(len(heights)) if k != last], [last]):
        while True:
            steps = []
            for rule in open_rules:
                for rung in range(rungs[rule] + 1, heights[rule] + 1):
                    wanted = np.where(np.arange(len(heights)) == rule, rung, rungs)
                    rejected = (depth + wanted > heights).any(axis=1)
                    lost = good[rejected].sum() / max(good.sum(), 1)
                    gain = bad[rejected].sum() / max(bad.sum(), 1) - GOOD_WEIGHT * lost
                    if gain > reached + 1e-12:
                        steps.append((lost, -gain, rule, rung, wanted, rejected))
            if not steps:
                break
            _, loss, _, _, rungs, rejected = min(steps, key=lambda s: s[:4])
            reached = -loss
            ladder.append((reached, rungs, rejected))
    return ladder


def provably_rare(rejected: int, n: int, limit: float, error: float) -> bool:
    """Exact one-sided binomial test: would ``rejected`` of ``n`` or fewer be rarer than ``error`` at a true rate of ``limit``?"""
    if not n:
        return False
    k = np.arange(rejected + 1)
    log_choose = np.concatenate([[0.0], np.cumsum(np.log(n - k[:-1]) - np.log(k[:-1] + 1))])
    return float(np.exp(log_choose + k * math.log(limit) + (n - k) * math.log1p(-limit)).sum()) <= error


def per_stratum(table: DataFrame, rows: int) -> DataFrame:
    """``table``, sent to every task if its counted rows are few, so that joining it does not gather a large stratum in one task."""
    return F.broadcast(table) if rows <= FEW_STRATA else table


def learn_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """``stratum, rule, cutoff`` of the certified rules, from rows ``doc, stratum, good, shares``.

    Conflicting labels of one document are rows of their own. Without labels the result is empty."""
    halves = labelled.withColumn("holdout", F.pmod(F.xxhash64("doc"), F.lit(2)) == 1)
    bins = (halves.where("not holdout").select("stratum", "good", F.explode("shares").alias("rule", "step"))
            .groupBy("stratum", "rule", "step").agg(F.sum(F.col("good").cast("long")).alias("good"), F.sum((~F.col("good")).cast("long")).alias("bad")))
    proposed = bins.groupBy("stratum", "rule").applyInPandas(lambda b: cutoff_ladder(b, max_false_rejection), "stratum string, rule string, cutoffs array<int>")
    ladders = materialize(proposed.groupBy("stratum").agg(F.sort_array(F.collect_list(F.struct("rule", "cutoffs"))).alias("rules")))
    strata = ladders.count()
    depth = F.expr("transform(rules, r -> size(filter(r.cutoffs, c -> shares[r.rule] > c)))")
    of = lambda name, rows: F.count_if(F.expr(rows)).alias(name)
    cells = (halves.join(per_stratum(ladders, strata), "stratum").withColumn("depth", depth).groupBy("stratum", "depth")
             .agg(of("good", "good and not holdout"), of("bad", "not good and not holdout"), of("held", "good and holdout"), F.first("rules").alias("rules")))

    def certify(cells):
        import pandas as pd

        rules = cells["rules"].iloc[0]
        depth, heights = np.array(cells["depth"].tolist()), np.array([len(r["cutoffs"]) for r in rules])
        good, bad, held = (cells[c].to_numpy() for c in ("good", "bad", "held"))
        best, chosen = 0.0, np.zeros_like(heights)
        for last in range(len(rules)):
            for gain, rungs, rejected in joint_ladder(depth, heights, good, bad, last):
                if not provably_rare(int(held[rejected].sum()), int(held.sum()), max_false_rejection, error / (strata * len(rules))):
                    break
                if gain > best:
                    best, chosen = gain, rungs
        passed = [(cells["stratum"].iloc[0], r["rule"], int(r["cutoffs"][k - 1])) for r, k in zip(rules, chosen, strict=True) if k]
        return pd.DataFrame(passed, columns=["stratum", "rule", "cutoff"])

    return cells.groupBy("stratum").applyInPandas(certify, "stratum string, rule string, cutoff int")


def judge_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang", label: str = "quality",
    max_false_rejection: float = 0.02, error: float = 0.05,
) -> DataFrame:
    """``doc_id, digest, measures, base_failed, broken_rules, kept`` per row of ``docs``; ``digest`` is the text's xxhash64.

    ``labels`` holds ``doc_id`` and ``label``: 1 for a good document, 0 for a bad one, null for neither. A null
    ``stratum`` is a stratum of its own. Null and empty texts have no words and fail the fixed rules. Rows that
    share an id are judged one by one."""
    measured = materialize(docs.select(F.col(f"`{doc_id}`").alias("doc"), F.coalesce(F.col(f"`{stratum}`").cast("string"), F.lit("")).alias("stratum"),
                                       F.xxhash64(F.col(f"`{text}`")).alias("digest"), quality_measures(F.col(f"`{text}`")).alias("measures"))
                           .withColumns({"shares": shares("measures"), "base_failed": base_failed("measures")}))
    marks = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("marked"), (F.col(label) > 0).alias("good")).distinct()
    labelled = measured.where("not base_failed").join(marks, F.col("doc") == F.col("marked")).select("doc", "stratum", "good", "shares")
    cutoffs = materialize(learn_cutoffs(labelled, max_false_rejection, error).groupBy("stratum").agg(F.collect_list(F.struct("rule", "cutoff")).alias("rules")))
    broken = F.coalesce(F.expr("transform(filter(rules, r -> shares[r.rule] > r.cutoff), r -> r.rule)"), F.array().cast("array<string>"))
    return (measured.join(per_stratum(cutoffs, cutoffs.count()), "stratum", "left").withColumn("broken_rules", broken)
            .select(F.col("doc").alias(doc_id), "digest", "measures", "base_failed", "broken_rules", (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept")))


def keep_good_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`judge_quality` keeps.

    A row is known by its id and its text, so rows that share an id, or have none, go or stay one by one."""
    of, digest = free_name(docs, "rejected_doc"), free_name(docs, "rejected_digest")
    verdicts = judge_quality(docs, labels, doc_id, text, **settings)
    rejected = verdicts.where("not kept").select(F.col(doc_id).alias(of), F.col("digest").alias(digest)).distinct()
    return docs.join(rejected, F.col(f"`{doc_id}`").eqNullSafe(F.col(of)) & (F.xxhash64(F.col(f"`{text}`")) == F.col(digest)), "left_anti")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    verdicts = judge_quality(read_table(spark, folder, "documents", ["doc_id", "text", "lang"]), read_table(spark, folder, "labels"))
    return verdicts.select("doc_id", *[f"measures.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept", "broken_rules")
