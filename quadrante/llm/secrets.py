"""Secrets in every version of every file, scanned once per distinct content.

Contents are addressed by their SHA-256. A ledger remembers which content was scanned by which version of which rule,
and what was found. A run scans only pairs that the ledger lacks and joins the findings back to
all paths, so copies, renames and old versions cost nothing. Everything is DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrante.session import materialize
from quadrante.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Raise ``version`` with every change of the pattern: contents are then scanned again.

    With ``value_group``, matches whose group is shorter than ``shortest`` are dropped."""

    kind: str
    pattern: str
    version: int = 1
    value_group: int = 0
    shortest: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", value_group=2, shortest=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("issued", r"(?:gh[opsru]_|glpat-|xox[abprs]-|sk_live_)[A-Za-z0-9_-]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
MATCHES = "array<struct<rank:int,kind:string,gap:int,length:int,kept:boolean>>"


def rule_matches(text: Column, rule: Rule, rank: int) -> Column:
    """The matches of one rule in order: code points since the match before, and in the match and its value."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(
        F.transform(F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches)), F.char_length).alias("gap"),
        F.transform(matches, F.char_length).alias("length"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.value_group)), F.char_length).alias("value"),
    )
    found = F.transform(parts, lambda p: F.struct(F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), p["gap"].alias("gap"), p["length"].alias("length"), (p["value"] >= rule.shortest).alias("kept")))
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(MATCHES))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows ``blob, rules, findings`` for the contents in ``versions``.

    ``ledger`` holds such rows from earlier runs; contents that it has under all current rule versions are not
    scanned. A null text is an empty one. Append the result to the ledger."""
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    blobs = versions.select(F.sha2(whole.cast("binary"), 256).alias("blob"), whole.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    current = F.array(*[F.lit(r.name) for r in rules])
    if ledger is None:
        unseen = blobs.withColumn("rules", current)
    else:
        known = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("known"))
        unseen = blobs.join(known, "blob", "left").withColumn("rules", F.array_except(current, F.coalesce("known", F.array().cast("array<string>")))).where(F.size("rules") > 0)
    found = [F.when(F.array_contains("rules", r.name), rule_matches(F.col("text"), r, k)).otherwise(F.array().cast(MATCHES)) for k, r in enumerate(rules)]
    # What lies between the matches and the matches themselves add up to positions. Contents are already dealt out by their hash, so the sums need no shuffle.
    matches = unseen.select("blob", "rules", F.posexplode_outer(F.concat(*found)).alias("place", "match")).select("blob", "rules", "place", "match.*")
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("blob", "rank").orderBy("place")).cast("int")
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "rank", "kind", "end")
    return matches.withColumn("end", end).groupBy("blob").agg(F.first("rules").alias("rules"), F.sort_array(F.collect_list(F.when(F.col("kept"), span))).alias("findings"))


def secrets_by_path(versions: DataFrame, ledger: DataFrame, text: str = "text", path: str = "doc_id", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``path, blob, findings`` for every row of ``versions``: findings of the current rules, by start.

    Repeated rows and other paths with the same content get the same findings."""
    current = [r.name for r in rules]
    of_rules = F.filter("findings", lambda f: F.array_contains(F.col("rules"), F.concat(f["kind"], F.lit("@"), F.element_at(F.create_map(*[F.lit(x) for r in rules for x in (r.kind, str(r.version))]), f["kind"]))))
    found = materialize(ledger.where(F.arrays_overlap("rules", F.array(*map(F.lit, current)))).select("blob", of_rules.alias("findings"))
             .groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("findings"))).alias("findings")))
    blob = F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary"), 256)
    return versions.select(F.col(f"`{path}`").alias(path), blob.alias("blob")).join(found, "blob", "left").select(path, "blob", "findings")


def span_list(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text of ``documents``, starting from an empty ledger."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = secrets_by_path(docs, materialize(scan_unseen(docs)))
    of = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    base = F.filter("findings", lambda f: f["rank"] < 3)
    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"), span_list(F.col("findings")).alias("spans"),
    )
