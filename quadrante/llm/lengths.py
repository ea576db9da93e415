"""Exact token counts for every context limit, from one histogram of encoded lengths.

Documents are encoded once and aggregated by length. A suffix sum over the histogram then answers, for any
context limit, how many documents are longer, how many tokens fit and how many are cut off. The histogram has
at most one row per distinct length, so questions about limits never touch the documents again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrante.llm.common import map_texts
from quadrante.llm.tokens import encoder, tokenizer_folder
from quadrante.session import materialize
from quadrante.sources.tables import read_table

#: Lengths per block of the two-level suffix sum.
BLOCK = 4096


def encoded_lengths(docs: DataFrame, text: str = "text", tokenizers: str | None = None, keep: str | None = None) -> DataFrame:
    """``n_tokens`` of each text, one row per input row, beside the string column ``keep`` if given; null and empty texts have 0 tokens."""
    folder = tokenizer_folder(tokenizers)
    kept = {keep: "string"} if keep else {}

    def count(batches):
        encode = encoder(folder)
        for texts, *others in batches:
            yield dict(zip(kept, others)) | {"n_tokens": [len(encode(t)) for t in texts]}

    return map_texts(docs, count, kept | {"n_tokens": "long"}, text, *kept)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``n_tokens, n_docs``: how many documents have each encoded length. Empty input gives no rows."""
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def limit_table(histogram: DataFrame) -> DataFrame:
    """One row per distinct length, read as a context limit L = ``n_tokens``.

    ``docs_longer`` and ``tokens_longer`` count documents over L and their tokens (the suffix sums);
    ``docs_within`` is the rest and ``quantile`` its share, so the p-quantile of the lengths is the first row with
    ``quantile >= p``. ``tokens_total`` is the corpus, ``tokens_kept`` what remains after cutting each
    document at L, and ``tokens_cut`` the difference.

    Sums run inside blocks of neighbouring lengths and then over the block totals. A text holds at most 2 GB,
    so there are at most half a million blocks at any corpus size."""
    blocked = histogram.select(
        F.floor(F.col("n_tokens") / BLOCK).alias("block"), "n_tokens", "n_docs", (F.col("n_tokens") * F.col("n_docs")).alias("tokens")
    )
    totals = blocked.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    after = totals.select(
        F.col("block").alias("of_block"),
        F.coalesce(F.sum("block_docs").over(later), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("block_tokens").over(later), F.lit(0)).alias("tokens_after"),
        F.sum("block_docs").over(everything).alias("docs_total"),
        F.sum("block_tokens").over(everything).alias("tokens_total"),
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = blocked.withColumns({
        "docs_above": F.coalesce(F.sum("n_docs").over(within), F.lit(0)),
        "tokens_above": F.coalesce(F.sum("tokens").over(within), F.lit(0)),
    }).join(after, F.col("block") == F.col("of_block"))
    longer, over = F.col("docs_above") + F.col("docs_after"), F.col("tokens_above") + F.col("tokens_after")
    kept = F.col("tokens_total") - over + F.col("n_tokens") * longer
    return summed.select(
        "n_tokens",
        "n_docs",
        longer.alias("docs_longer"),
        over.alias("tokens_longer"),
        (F.col("docs_total") - longer).alias("docs_within"),
        ((F.col("docs_total") - longer) / F.col("docs_total")).alias("quantile"),
        "tokens_total",
        kept.alias("tokens_kept"),
        (F.col("tokens_total") - kept).alias("tokens_cut"),
    )


def tokens_within(table: DataFrame, limit: int) -> DataFrame:
    """One row for any ``limit``, present as a length or not: documents over it and tokens kept under it."""
    short, long = F.col("n_tokens") <= limit, F.col("n_tokens") > limit
    return table.agg(
        F.coalesce(F.sum(F.when(long, F.col("n_docs"))), F.lit(0)).alias("docs_longer"),
        F.coalesce(F.sum(F.when(short, F.col("n_tokens") * F.col("n_docs")).when(long, limit * F.col("n_docs"))), F.lit(0)).alias("tokens_kept"),
    )


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the ``documents`` table for every context limit."""
    return limit_table(materialize(length_histogram(encoded_lengths(read_table(spark, folder, "documents")))))
