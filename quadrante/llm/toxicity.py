"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Most toxic documents carry no label, so text without a label cannot serve as clean. Non-negative
positive-unlabelled learning corrects for that: with the share of toxic documents known, the risk on clean text is the risk on
unlabelled text less the part that toxic text contributes, and that estimate is kept from falling below zero."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrante.llm.common import bounded_sample, crc_bucket, map_texts
from quadrante.session import materialize
from quadrante.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
#: Rows that the classifier is fitted on, at most: confirmed toxic ones and unlabelled ones.
TOXIC_ROWS, UNLABELLED_ROWS = 10_000, 30_000
#: Words that the classifier weighs at most.
FEATURES = 1 << 16
#: A word is weighed if it is so many times as common in toxic documents as in all, and if chance would do that to it no more often than this.
LEAST_LIFT, CHANCE = 4.0, 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over the presence of words."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Between 0 and 1; texts without known words, empty ones included, get the score of the bias."""
        held = self.weights.keys() & set(WORD.findall((text or "").lower()))
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[w] for w in sorted(held)), -30, 30))))


def fit_non_negative(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, features: int, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias of least non-negative risk under the logistic loss.

    ``rows, columns`` name the words present in each document, ``toxic`` marks confirmed documents and ``prior`` is the share
    of toxic documents. Where the estimated risk on clean text is negative, the step climbs it instead."""
    w = np.zeros(features + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)
    share = np.where(toxic, 1 / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1))
    for t in range(1, steps + 1):
        margin = w[-1] + np.bincount(rows, w[columns], len(toxic))
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        loss_as_clean = share * np.logaddexp(0, margin)
        clean_risk = loss_as_clean[~toxic].sum() - prior * loss_as_clean[toxic].sum()
        pull_clean = np.where(toxic, -prior * share * p, share * p)
        pull_toxic = np.where(toxic, prior * share * (p - 1), 0)
        pull = pull_toxic + pull_clean if clean_risk >= 0 else -pull_clean
        gradient = np.append(np.bincount(columns, pull[rows], features), pull.sum()) + decay * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return w[:-1], float(w[-1])


def telling_words(sample: DataFrame) -> list[str]:
    """Words much commoner in confirmed toxic documents than in unlabelled ones; at most FEATURES, the surest first. ``sample``: ``text, toxic``.

    The test bounds the binomial tail of the word's documents that are toxic. So a rare word needs no more documents in a large
    sample than in a small one."""

    def count(batches):
        found = {True: Counter(), False: Counter()}
        for texts, toxic in batches:
            for t, of in zip(texts, toxic, strict=True):
                found[of].update(set(WORD.findall((t or "").lower())))
        for of, words in found.items():
            yield {"word": list(words), "toxic": list(words.values()) if of else [0] * len(words), "other": [0] * len(words) if of else list(words.values())}

    sizes = sample.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")).first()
    if not sizes["toxic"] or not sizes["other"]:
        return []
    words = map_texts(sample, count, {"word": "string", "toxic": "long", "other": "long"}, "text", "toxic").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    words = materialize(words)
    expected = sizes["toxic"] / (sizes["toxic"] + sizes["other"])
    total, share = F.col("toxic") + F.col("other"), F.col("toxic") / (F.col("toxic") + F.col("other"))
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - expected))).otherwise(0.0)
    surprise = total * (share * F.log(F.greatest(share, F.lit(1e-9)) / expected) + rest)
    lift = (F.col("toxic") / sizes["toxic"]) / ((F.col("other") + 0.5) / (sizes["other"] + 1))
    telling = words.where((lift >= LEAST_LIFT) & (surprise >= -math.log(CHANCE)))
    return [r["word"] for r in telling.orderBy(surprise.desc(), "word").limit(FEATURES).select("word").collect()]


def learn_toxicity(confirmed: DataFrame, unlabelled: DataFrame, prior: float, text: str = "text") -> ToxicityModel:
    """A model from bounded samples of both kinds. Without confirmed documents nothing scores above 0.5."""
    both = confirmed.select(F.col(text).alias("text"), F.lit(True).alias("toxic")).union(unlabelled.select(F.col(text).alias("text"), F.lit(False).alias("toxic")))
    words = telling_words(both)
    place = {w: k for k, w in enumerate(words)}

    def encode(batches):
        for texts, toxic in batches:
            yield {"toxic": toxic, "words": [sorted(place[w] for w in place.keys() & set(WORD.findall((t or "").lower()))) for t in texts]}

    encoded = map_texts(both, encode, {"toxic": "boolean", "words": "array<int>"}, "text", "toxic")
    counted = encoded.groupBy("toxic", "words").count().toPandas()
    if not words or not counted["toxic"].any():
        return ToxicityModel({}, -5.0)
    repeated = counted.loc[counted.index.repeat(counted["count"])].sort_values(["toxic", "words"], key=lambda c: c.map(str))
    sizes = repeated["words"].map(len).to_numpy()
    weights, bias = fit_non_negative(
        np.repeat(np.arange(len(repeated)), sizes), np.concatenate([np.zeros(0, np.int64), *repeated["words"]]).astype(np.int64), repeated["toxic"].to_numpy(bool), len(words), prior)
    return ToxicityModel(dict(zip(words, weights.tolist(), strict=True)), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` per row of ``docs``, from the text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for ids, texts in batches:
            yield {"doc": ids, "score": [shared.value.score(t) for t in texts]}

    return map_texts(docs, score, {"doc": dict(docs.dtypes)[doc_id].replace("bigint", "long"), "score": "double"}, doc_id, text).withColumnRenamed("doc", doc_id)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    held_out = crc_bucket("doc_id", 5) == 0
    labels = materialize(read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.05
    training = docs.where(~held_out)
    toxic = bounded_sample(labels.where("toxic = 1"), "doc_id", TOXIC_ROWS).select("doc_id")
    # The risk estimator takes unlabelled text to be drawn from all text, confirmed documents included.
    unlabelled = bounded_sample(training.select("doc_id"), "doc_id", UNLABELLED_ROWS)
    # The samples are bounded, so their ids are sent to every task and no other text is moved.
    pick = lambda ids: materialize(training.join(F.broadcast(ids), "doc_id", "left_semi"))
    model = learn_toxicity(pick(toxic), pick(unlabelled), min(max(float(prior), 0.001), 0.9))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
