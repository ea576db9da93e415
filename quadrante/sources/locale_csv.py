"""Semicolon-separated text with a decimal comma.

Numbers are written with a comma as decimal mark and no grouping, booleans as
1 or 0, dates as ``yyyy-MM-dd`` and nulls as empty fields. Doubles are written
through a wide decimal so that no exponent appears; those that need more digits keep
their shortest exact form. Reading the text back gives the same double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadrante.functions.numbers import parse_decimal_comma


def _format_column(field: T.StructField) -> Column:
    c = F.col(field.name)
    t = field.dataType
    if isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)):
        text = c.try_cast("decimal(38,12)").cast("string")
        text = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
        text = F.regexp_replace(text, r"\.", ",")
        if not isinstance(t, T.DecimalType):
            exact = c.try_cast("decimal(38,12)").cast("double") == c.cast("double")
            text = F.when(exact, text).otherwise(F.regexp_replace(c.cast("string"), r"\.", ","))
        return F.when(c.isNull(), F.lit("")).otherwise(text)
    if isinstance(t, T.BooleanType):
        return F.when(c.isNull(), F.lit("")).when(c, F.lit("1")).otherwise(F.lit("0"))
    if isinstance(t, T.DateType):
        return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(""))
    return F.coalesce(c.cast("string"), F.lit(""))


def format_locale_columns(df: DataFrame) -> DataFrame:
    """Every column as its text form, names and order kept."""
    return df.select(*[_format_column(f).alias(f.name) for f in df.schema.fields])


def format_locale_lines(df: DataFrame, keep: list[str] | None = None, sep: str = ";") -> DataFrame:
    """One text line per row: all columns in order joined by ``sep``. Columns
    named in ``keep`` are carried beside the line unchanged."""
    texts = [_format_column(f) for f in df.schema.fields]
    return df.select(*(keep or []), F.concat_ws(sep, *texts).alias("line"))


def write_locale_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
                     sep: str = ";", mode: str = "overwrite") -> None:
    """Write ``df`` as text files with a header. ``partition_by`` columns split
    the output into folders named ``<column>_pasta=<value>``; the columns stay
    in the lines too, so every line holds the full row."""
    out = format_locale_columns(df)
    parts = []
    for name in partition_by or []:
        out = out.withColumn(f"{name}_pasta", F.col(name))
        parts.append(f"{name}_pasta")
    writer = (out.write.mode(mode).option("sep", sep).option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", "").option("emptyValue", "").option("encoding", "UTF-8"))
    if parts:
        writer = writer.partitionBy(*parts)
    writer.csv(path)


def read_locale_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
                    encoding: str = "UTF-8") -> DataFrame:
    """Read semicolon files with a header and a decimal comma into ``schema``.
    Every field is read as text and converted here, since Spark's own number
    parsing under a locale silently nulls doubles. Unparsable values become null."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.option("sep", sep).option("header", True).option("encoding", encoding)
           .schema(text_schema).csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        blank = c.isNull() | (F.trim(c) == "")
        t = f.dataType
        if isinstance(t, T.DecimalType):
            v = parse_decimal_comma(c, t.precision, t.scale)
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            v = F.regexp_replace(F.trim(c), ",", ".").try_cast("double")
        elif isinstance(t, (T.LongType, T.IntegerType, T.ShortType)):
            v = F.regexp_replace(F.trim(c), ",", ".").try_cast("double").try_cast(t.simpleString())
        elif isinstance(t, T.BooleanType):
            v = F.when(F.trim(c).isin("1", "1.0", "1,0", "true", "True"), True) \
                .when(F.trim(c).isin("0", "0.0", "0,0", "false", "False"), False)
        elif isinstance(t, T.DateType):
            v = F.try_to_date(F.trim(c), "yyyy-MM-dd")
        else:
            v = c
        cols.append(F.when(~blank, v).cast(t).alias(f.name))
    return raw.select(*cols)
