"""Least squares from sums of products, and recursive forecasts inside Spark expressions.

A regression needs its rows only through the sums of products of each two columns. Spark adds these up per series, over groups or
over running windows, so long series are shared by many tasks and one small row per series is left to solve."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F


def product_sums(inputs: list[Column], targets: list[Column], over: WindowSpec | None = None) -> Column:
    """Sums of the products of each two of an intercept, ``inputs`` and ``targets``, as one array: the upper triangle, row by row.

    Rows in which any of them is null must be left out before."""
    values = [F.lit(1.0), *inputs, *targets]
    sums = [F.sum(a * b) for i, a in enumerate(values) for b in values[i:]]
    return F.array(*[s.over(over) if over else s for s in sums])


def solve_products(sums: np.ndarray, inputs: int, targets: int) -> np.ndarray | None:
    """Intercept and coefficients of each target, shape (targets, 1 + inputs); None if they are not unique."""
    size = 1 + inputs + targets
    products = np.zeros((size, size))
    products[np.triu_indices(size)] = sums
    products += np.triu(products, 1).T
    n, mean = products[0, 0], products[0] / max(products[0, 0], 1)
    centred = products - n * np.outer(mean, mean)
    variation = np.diag(centred)[1 : 1 + inputs]
    if n <= inputs or (variation <= 1e-12 * np.diag(products)[1 : 1 + inputs]).any():
        return None
    spread = np.sqrt(variation)
    related = centred[1 : 1 + inputs, 1 : 1 + inputs] / np.outer(spread, spread)
    if np.linalg.matrix_rank(related, tol=1e-10, hermitian=True) < inputs:
        return None
    slopes = np.linalg.solve(related, centred[1 : 1 + inputs, 1 + inputs :] / spread[:, None]) / spread[:, None]
    return np.column_stack([mean[1 + inputs :] - mean[1 : 1 + inputs] @ slopes, slopes.T])


def solve_each(sums: np.ndarray | None, late: np.ndarray, inputs: int, targets: int) -> list[np.ndarray | None]:
    """An equation for each target from the rows in ``sums``, which have all targets, and those in ``late``, which end before the later targets."""
    size = 1 + inputs + targets
    products = np.zeros((size, size))
    if sums is not None:
        products[np.triu_indices(size)] = sums
    found = []
    for place in range(inputs, inputs + targets):
        columns = [*range(1 + inputs), 1 + place]
        rows = np.array([[1.0, *row[:inputs], row[place]] for row in late if len(row) > place]).reshape(-1, len(columns))
        solved = solve_products((products[np.ix_(columns, columns)] + rows.T @ rows)[np.triu_indices(len(columns))], inputs, 1)
        found.append(None if solved is None else solved[0])
    return found


def fit_equations(sums: DataFrame, inputs: int, targets: int) -> DataFrame:
    """``sums`` with its column ``sums`` replaced by ``equations``: an array for each target, intercept first; null if not unique.

    A column ``late`` may hold further rows, each its inputs and then its first targets only. Every target is then fitted
    on the rows that have it, and is null by itself if not unique."""
    late = "late" in sums.columns
    rest = [f for f in sums.schema.fields if f.name not in ("sums", "late")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest] + ["equations array<array<double>>"])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if late:
                found = [[None if e is None else e.tolist() for e in solve_each(s, r, inputs, targets)] for s, r in zip(rows["sums"], rows["late"])]
                yield rows.drop(columns=["sums", "late"]).assign(equations=found)
            else:
                found = [None if s is None else solve_products(np.asarray(s, float), inputs, targets) for s in rows["sums"]]
                yield rows.drop(columns="sums").assign(equations=[None if f is None else f.tolist() for f in found])

    return sums.select(*[f"`{f.name}`" for f in rest], "sums", *["late"] * late).mapInPandas(solve, schema)


def apply_equation(equation: Column, values: Column) -> Column:
    """Intercept plus the sum of coefficients times ``values``."""
    terms = F.zip_with(F.slice(equation, 2, F.size(equation) - 1), values, lambda c, v: c * v)
    return F.aggregate(terms, F.get(equation, F.lit(0)), lambda total, term: total + term)


def roll_forward(equations: Column, recent: Column, steps: int) -> Column:
    """Forecasts of ``steps`` steps, each an array with one value per equation.

    ``recent`` holds the values that the equations read, newest first. Every step puts its forecasts in front and drops as many at the end."""
    start = F.struct(recent.alias("recent"), F.array().cast("array<array<double>>").alias("found"))

    def step(state: Column, _: Column) -> Column:
        found = F.transform(equations, lambda e: apply_equation(e, state["recent"]))
        moved = F.slice(F.concat(found, state["recent"]), F.lit(1), F.size(state["recent"]))
        return F.struct(moved.alias("recent"), F.concat(state["found"], F.array(found)).alias("found"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)["found"]
