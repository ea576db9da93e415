"""Personal data in texts, found from anchors.

One pass of an Aho-Corasick automaton over a text finds the characters and cues that every identifier must contain: at
signs, plus signs, digits, URL schemes and bank-account cues. Around each anchor a local parser expands to the
boundaries of the identifier and validates it. Text without anchors is never looked at twice."""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrante.llm.common import map_texts
from quadrante.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "login_url")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
ADDRESS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"[:\x20]*([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})")
#: Characters of a bank account number by country.
IBAN_LENGTHS = {country: int(length) for length, countries in {
    "15": "NO", "16": "BE", "18": "DK FI FK FO GL NL SD", "19": "MK SI", "20": "AT BA EE KZ LT LU MN XK", "21": "CH HR LI LV",
    "22": "BG BH CR DE GB GE IE ME RS VA", "23": "AE GI IL IQ OM SO TL", "24": "AD CZ ES MD PK RO SA SE SK TN VG", "25": "LY PT ST",
    "26": "IS TR", "27": "BI DJ FR GR IT MC MR SM", "28": "AL AZ BY CY DO GT HN HU LB NI PL SV", "29": "BR EG PS QA UA",
    "30": "JO KW MU YE", "31": "MT SC", "32": "LC", "33": "RU",
}.items() for country in countries.split()}
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[^\s/]+")


@lru_cache(maxsize=1)
def anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for cue, parser in {"@": "email", "+": "phone", "://": "login_url", "IBAN": "iban", "iban": "iban", **dict.fromkeys("0123456789", "digit")}.items():
        automaton.add_word(cue, (parser, len(cue)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Check sum of payment card numbers."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def small_number(part: str) -> bool:
    """At most 255, leading zeros ignored."""
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def valid_iban(account: str) -> bool:
    """ISO 7064 check of a bank account number."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def account_length(candidate: str) -> int:
    """Characters of ``candidate``, blanks included, that its leading bank account takes; 0 if there is no valid one.

    Words may follow the account. Its country says where it ends; for an unlisted country it is the longest valid one."""
    ends = [k for k, c in enumerate(candidate, 1) if c != " "]
    known = IBAN_LENGTHS.get(candidate[:2])
    for n in [known] if known else range(len(ends), 14, -1):
        if n <= len(ends) and valid_iban(candidate[: ends[n - 1]].replace(" ", "")):
            return ends[n - 1]
    return 0


def personal_spans(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, rank of the kind, end)`` of every identifier, by start; code points, end exclusive.

    Spans of one kind do not overlap: the leftmost wins, and one that fails its check uses up its characters, except
    for bank accounts, whose end only the check can tell."""
    text = text or ""
    found: list[tuple[int, int, int]] = []
    after = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        after[kind] = end
        if valid:
            found.append((start, KINDS.index(kind), end))

    for last, (cue, length) in anchors().iter(text):
        at = last + 1 - length
        if cue == "digit":
            if at >= after["ip"]:
                if match := ADDRESS.match(text, at):
                    take("ip", at, match.end(), all(map(small_number, match.groups())))
                else:
                    after["ip"] = DIGITS.match(text, at).end()
            if at >= after["card"] and (match := CARD.match(text, at)):
                digits = match[0].replace(" ", "").replace("-", "")
                take("card", at, match.end(), 14 <= len(digits) <= 19 and luhn(digits))
        elif cue == "email":
            start = at
            while start > after["email"] and LOCAL_PART.match(text, start - 1):
                start -= 1
            if start < at and (match := DOMAIN.match(text, at)):
                take("email", start, match.end(), True)
        elif cue == "phone":
            if at >= after["phone"] and (match := PHONE.match(text, at)):
                take("phone", at, match.end(), 10 <= sum(map(str.isdigit, match[0])) <= 15)
        elif cue == "iban":
            if at >= after["iban"] and (match := IBAN.match(text, last + 1)):
                length = account_length(match[1])
                take("iban", match.start(1), match.start(1) + length, length > 0)
        elif match := LOGIN.match(text, at):
            start = at
            while start > after["login_url"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            take("login_url", start, match.end(), start < at)
    return [(start, end, KINDS[rank]) for start, rank, end in sorted(found)]


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, starts, ends, kinds`` per row of ``docs``: aligned arrays, by start. Null and empty texts have none."""

    def find(batches):
        for ids, texts in batches:
            spans = [personal_spans(t) for t in texts]
            yield {"doc": ids, **{name: [[s[k] for s in found] for found in spans] for k, name in enumerate(("starts", "ends", "kinds"))}}

    types = {"doc": dict(docs.dtypes)[doc_id].replace("bigint", "long"), "starts": "array<int>", "ends": "array<int>", "kinds": "array<string>"}
    return map_texts(docs, find, types, doc_id, text).withColumnRenamed("doc", doc_id)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in every text of ``documents``."""
    found = find_personal_data(read_table(spark, folder, "documents", ["doc_id", "text"]))
    spans = F.zip_with(F.arrays_zip("starts", "ends"), "kinds", lambda s, kind: F.struct(kind.alias("kind"), F.concat_ws(":", kind, s["starts"], s["ends"]).alias("label")))
    of = lambda kind: F.size(F.filter("kinds", lambda k: k == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda kept: F.array_join(F.transform(kept, lambda s: s["label"]), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:4]))
    return found.withColumn("spans", spans).select(
        "doc_id", *[of(kind) for kind in KINDS[:4]], F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
