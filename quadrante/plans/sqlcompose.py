"""Assemble reference SQL from named steps.

Each step is a SELECT over the input tables or over earlier steps; a query's
reference SQL is its step and every step it depends on, as one WITH clause.
"""

from __future__ import annotations


def compose(steps: list[tuple[str, str]], final: str) -> str:
    """``WITH name AS (sql), ... final``, keeping the given order."""
    seen: list[str] = []
    parts: list[str] = []
    for name, sql in steps:
        if name in seen:
            continue
        seen.append(name)
        parts.append(f"{name} AS (\n{sql.strip()}\n)")
    if not parts:
        return final
    return "WITH " + ",\n".join(parts) + "\n" + final.strip()
