"""Exact percentiles with linear interpolation, stated in SQL.

The value at fraction ``p`` of ``n`` sorted values sits at position
``(n - 1) * p``; between two neighbours it is ``lo + (hi - lo) * frac``, so a
percentile that falls on two equal values is exactly that value and can be
compared with the data without a last-bit difference.
"""

from __future__ import annotations


def percentile_sql(sorted_list: str, p: str) -> str:
    """The percentile in DuckDB SQL over a sorted list expression."""
    n = f"len({sorted_list})"
    pos = f"(({n} - 1)::double * ({p}))"
    lo = f"{sorted_list}[floor({pos})::bigint + 1]"
    hi = f"{sorted_list}[ceil({pos})::bigint + 1]"
    return f"(CASE WHEN {n} > 0 THEN {lo} + ({hi} - {lo}) * ({pos} - floor({pos})) END)"
