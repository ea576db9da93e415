"""Language of a text from the character trigrams it shares with each language.

Every language has a Bloom filter of its common trigrams. The filters are bit-sliced: one table of slots whose bits are the
languages, so a trigram's slots, combined by AND, give all languages that contain it in one lookup. Counting
the bits per language over a text and taking off the hits that a filter of that fill gives by chance decides."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrante.llm.common import crc_bucket, map_texts
from quadrante.sources.tables import read_table

NOT_LETTERS = re.compile(r"[\W\d_]+")
UNDETERMINED = "und"
SLOTS = 1 << 20
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: Labelled rows of each language that the filters are learned from, at most. Languages with fewer keep them all.
TRAINING_ROWS = 15_000
#: Characters looked at together; the numbers made from them take many times their room.
SLICE = 1 << 20
#: A trigram belongs to a language if this share of its documents holds it; so a language has at most its trigrams per document / share.
COMMON_SHARE = 0.02


def trigrams(text: str) -> np.ndarray:
    """Codes of all runs of three characters over the lower-cased words, one blank around each."""
    letters = f" {NOT_LETTERS.sub(' ', text.lower()).strip()} "
    points = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return points[:-2] | points[1:-1] << np.uint64(21) | points[2:] << np.uint64(42)


def slices(text: str) -> list[str]:
    """``text`` in parts of SLICE characters."""
    return [text[k : k + SLICE] for k in range(0, len(text), SLICE)]


def slots_of(grams: np.ndarray) -> np.ndarray:
    """The three slots of each trigram, shape (3, n)."""
    with np.errstate(over="ignore"):
        return (grams * MIXERS[:, None]) >> np.uint64(64 - SLOTS.bit_length() + 1)


@dataclass(frozen=True)
class LanguageFilters:
    """``table[w, slot]`` holds the bits of languages 64 w to 64 w + 63."""

    languages: list[str]
    table: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(grams)
        table = np.zeros((len(languages) // 64 + 1, SLOTS), np.uint64)
        for k, language in enumerate(languages):
            table[k // 64, np.unique(slots_of(grams[language]))] |= np.uint64(1 << k % 64)
        return cls(languages, table)

    def chance(self) -> np.ndarray:
        """For each language, how often a foreign trigram hits by chance."""
        fill = [np.count_nonzero(self.table[k // 64] & np.uint64(1 << k % 64)) / SLOTS for k in range(len(self.languages))]
        return np.array(fill) ** len(MIXERS)

    def predict(self, text: str | None, chance: np.ndarray) -> tuple[str, float]:
        """Language and score; the score is the winner's part of the corrected hits of all languages."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        hits, n = np.zeros(len(self.languages)), 0
        for part_of_text in slices(text):
            slots = slots_of(trigrams(part_of_text))
            n += slots.shape[1]
            for w, part in enumerate(self.table):
                held = part[slots[0]] & part[slots[1]] & part[slots[2]]
                for k in range(64 * w, min(64 * w + 64, len(hits))):
                    hits[k] += np.count_nonzero(held & np.uint64(1 << k % 64))
        hits = np.maximum(hits - chance * n, 0) / (1 - chance)
        best = int(hits.argmax())
        return self.languages[best], float(hits[best] / hits.sum()) if hits.any() else 0.0


def learn_filters(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageFilters:
    """Filters of the trigrams that are common in each language of ``labelled``; rows with a null language are left out."""

    def count(batches):
        seen: dict[str, list[np.ndarray]] = {}
        total: dict[str, int] = {}
        for texts, languages in batches:
            for t, of in zip(texts, languages, strict=True):
                if t and of is not None:
                    seen.setdefault(of, []).append(np.unique(np.concatenate([np.unique(trigrams(part)) for part in slices(t)])))
                    total[of] = total.get(of, 0) + 1
            for of, parts in seen.items():
                if sum(map(len, parts)) > 1_000_000:
                    yield tally(of, parts)
                    parts.clear()
        for of, parts in seen.items():
            yield tally(of, parts)
        yield {"language": list(total), "gram": [None] * len(total), "n": list(total.values())}

    def tally(of, parts):
        grams, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)
        return {"language": [of] * len(grams), "gram": grams.view(np.int64), "n": counts}

    counts = map_texts(labelled, count, {"language": "string", "gram": "long", "n": "long"}, text, language).groupBy("language", "gram").agg(F.sum("n").alias("n"))
    totals = {r["language"]: r["n"] for r in counts.where("gram is null").collect()}
    least = F.element_at(F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, COMMON_SHARE * n)]), F.col("language")) if totals else F.lit(0)
    grams: dict[str, list[int]] = {language: [] for language in totals}
    for row in counts.where("gram is not null").where(F.col("n") >= least).toLocalIterator():
        grams[row["language"]].append(row["gram"])
    return LanguageFilters.build({k: np.array(v, np.int64).view(np.uint64) for k, v in grams.items()})


def identify_languages(docs: DataFrame, filters: LanguageFilters, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` per row of ``docs``, from the text alone. Texts that are null or have no letter are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches):
        chance = shared.value.chance()
        for ids, texts in batches:
            found = [shared.value.predict(t, chance) for t in texts]
            yield {"doc": ids, "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    types = {"doc": dict(docs.dtypes)[doc_id].replace("bigint", "long"), "lang_pred": "string", "score": "double"}
    return map_texts(docs, predict, types, doc_id, text).withColumnRenamed("doc", doc_id)


def sample_by_language(labelled: DataFrame, language: str = "lang", key: str = "doc_id", rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` rows of each language, or all if it has fewer, picked by a hash of ``key``: the same rows on every run."""
    counts = {r[language]: r["count"] for r in labelled.groupBy(language).count().collect()}
    large = {name: int(1_000_000 * rows / n) for name, n in counts.items() if n > rows}
    if not large:
        return labelled
    share = F.try_element_at(F.create_map(*[F.lit(x) for pair in large.items() for x in pair]), F.col(language))
    return labelled.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.coalesce(share, F.lit(1_000_000)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = crc_bucket("doc_id", 4) == 2
    filters = learn_filters(sample_by_language(docs.where(~held_out & F.col("lang").isNotNull())))
    return identify_languages(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
