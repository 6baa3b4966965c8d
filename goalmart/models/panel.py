"""Imputation of rates for the years in which a municipality was not assessed.

Uses a two-way fixed effects model (municipality plus year) fitted by least squares. Given the year
effects, a municipality's effect is its mean residual. Substituting that leaves one normal equation
per year, in which municipalities with the same missingness pattern can be grouped. The fit is therefore
exact after a single aggregation over at most 2,048 patterns, with no iteration.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.functions.columns import explode_structs, record, total
from goalmart.literacy import FIRST_YEAR, GOAL_YEAR, REPORT_YEAR
from goalmart.models.history import mean_non_null, rate_history, rate_in
from goalmart.scratch import materialize

_YEARS = range(FIRST_YEAR, GOAL_YEAR + 1)


def _year_effects(history: DataFrame) -> dict[int, float]:
    """Estimate the fixed effect of each year that has at least one observed rate."""
    rates = [rate_in(year) for year in _YEARS]
    patterns = history.groupBy(F.array(*map(F.isnotnull, rates))).agg(
        F.count("*"), F.array(*map(total, rates))
    )

    normal_matrix = np.zeros((len(_YEARS), len(_YEARS)))
    residuals = np.zeros(len(_YEARS))
    obs_counts = np.zeros(len(_YEARS))
    for pattern, row_count, rate_sums in patterns.collect():
        year_mask = np.array(pattern, dtype=float)
        demeaning_matrix = (
            np.diag(year_mask) - np.outer(year_mask, year_mask) / year_mask.sum()
        )
        normal_matrix += row_count * demeaning_matrix
        residuals += demeaning_matrix @ rate_sums
        obs_counts += row_count * year_mask
    # Effects are identified only up to a constant, so the most observed year is the reference, fixed at zero.
    is_free = (obs_counts > 0) & (np.arange(len(_YEARS)) != obs_counts.argmax())
    effects = np.zeros(len(_YEARS))
    effects[is_free] = np.linalg.solve(
        normal_matrix[np.ix_(is_free, is_free)], residuals[is_free]
    )
    return {
        year: float(effect)
        for year, effect, count in zip(_YEARS, effects, obs_counts, strict=True)
        if count
    }


def impute_panel(results: DataFrame, anchor_year: int = REPORT_YEAR) -> DataFrame:
    """Return the yearly `rate`, `fitted` and coalesced `filled` values of municipalities assessed in `anchor_year`."""
    history = materialize(
        rate_history(results, _YEARS).where(rate_in(anchor_year).isNotNull()), "panel"
    )
    effects = _year_effects(history) or {anchor_year: 0.0}
    year_structs = (
        record(
            ano=F.lit(year).cast("bigint"),
            rate=rate_in(year),
            fitted=F.col("own_effect") + effect,
        )
        for year, effect in effects.items()
    )
    return (
        history.withColumn(
            "own_effect",
            mean_non_null([rate_in(year) - effect for year, effect in effects.items()]),
        )
        .select("id_municipio", explode_structs(year_structs))
        .withColumn("filled", F.coalesce("rate", "fitted"))
    )
