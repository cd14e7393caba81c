"""Grouped ordinary least squares regression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A factor is treated as collinear if the preceding ones leave less than this share of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_per_group(
    df: DataFrame, keys: Sequence[str], target: str, factors: Mapping[str, str]
) -> DataFrame:
    """Regress ``target`` on a small number of factor columns within each group, without an intercept.

    ``factors`` maps each coefficient name to its column. The result contains the keys, the number of
    ``observations`` and the coefficients, which are null if there is no unique solution. Only the sums
    for the normal equations are shuffled, so groups can be arbitrarily large.
    """
    terms = [*factors.values(), target]
    num_factors = len(factors)
    indices = [
        (row, column) for row in range(num_factors) for column in range(num_factors + 1)
    ]
    sum_exprs = (
        F.expr(f"sum({terms[row]} * {terms[column]}) as m{row}_{column}")
        for row, column in indices
    )
    equations = df.groupBy(*keys).agg(F.count("*").alias("observations"), *sum_exprs)
    equations = equations.withColumns(
        {f"scale{row}": F.col(f"m{row}_{row}") for row in range(num_factors)}
    )

    # Gauss-Jordan elimination. The matrix is positive semi-definite, so no row swaps are needed.
    for step in range(num_factors):
        pivot = f"if(m{step}_{step} > {_COLLINEARITY_TOLERANCE} * scale{step}, m{step}_{step}, null)"
        updates = {}
        for row, column in indices:
            if column > step:
                ratio = f"m{step}_{column} / {pivot}"
                updates[f"m{row}_{column}"] = (
                    ratio
                    if row == step
                    else f"m{row}_{column} - m{row}_{step} * {ratio}"
                )
        equations = equations.withColumns(
            {name: F.expr(value) for name, value in updates.items()}
        )
    return equations.selectExpr(
        *keys,
        "observations",
        *(f"m{row}_{num_factors} as {name}" for row, name in enumerate(factors)),
    )
