"""Readers and writers: Parquet tables of the raw feeds, and the
semicolon / decimal-comma text format the study exchanges files in."""

from quadrante.sources.tables import read_table
from quadrante.sources.locale_csv import (
    format_locale_lines,
    read_locale_csv,
    write_locale_csv,
)

__all__ = ["read_table", "format_locale_lines", "read_locale_csv", "write_locale_csv"]
