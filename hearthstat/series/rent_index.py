"""A fixed-effects price index based on within-region price changes.

The log level is modelled as a region effect plus a month effect. Demeaning each series eliminates
the region effects, however many there are, and leaves one normal equation per month. Tasks
accumulate the coefficients of those equations as matrix products, so the size of each indicator's
linear system depends only on its number of months.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.values import month_start
from hearthstat.panel.prices import SERIES
from hearthstat.session import ship_with_tasks

ship_with_tasks(__name__)

_TERMS_SCHEMA = (
    "indicator_id string, month_no int, other_month int, overlap double, "
    "n_regions bigint, deviation double"
)
_INDEX_SCHEMA = "indicator_id string, month_no int, n_regions bigint, rent_index double"


def compute_same_series_index(levels: DataFrame) -> DataFrame:
    """Compute each indicator's monthly index from positive levels, with the first month as 100.

    The index is null for months not connected to the base month by a chain of shared regions.
    """
    series = (
        levels.groupBy(*SERIES)
        .agg(F.expr("collect_list(struct(month_no, ln(level) AS log)) AS cells"))
        .selectExpr("indicator_id", "cells.month_no AS months", "cells.log AS logs")
    )
    equations = (
        series.mapInPandas(_compute_equation_terms, _TERMS_SCHEMA)
        .groupBy("indicator_id", "month_no", "other_month")
        .agg(
            *[F.sum(name).alias(name) for name in ("overlap", "n_regions", "deviation")]
        )
    )
    return (
        equations.groupBy("indicator_id")
        .applyInPandas(_solve_index, _INDEX_SCHEMA)
        .select(
            "indicator_id",
            month_start("month_no").alias("month"),
            "n_regions",
            "rent_index",
        )
    )


def _compute_equation_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's partial sums for the upper triangle of the normal equations.

    The monthly totals ``n_regions`` and ``deviation`` are stored on the diagonal entries.
    """
    for batch in batches:
        for indicator_id, series in batch.groupby("indicator_id"):
            lengths = series["months"].map(len).to_numpy()
            series_idx = np.repeat(np.arange(len(series)), lengths)
            months, month_idx = np.unique(
                np.concatenate(list(series["months"])), return_inverse=True
            )
            log_levels = np.concatenate(list(series["logs"]))
            deviations = (
                log_levels - (np.bincount(series_idx, log_levels) / lengths)[series_idx]
            )

            incidence = np.zeros((len(series), len(months)))
            incidence[series_idx, month_idx] = 1.0
            overlap = (incidence / lengths[:, None]).T @ incidence
            row_idx, col_idx = np.nonzero(np.triu(overlap))
            is_diagonal = row_idx == col_idx
            yield pd.DataFrame(
                {
                    "indicator_id": indicator_id,
                    "month_no": months[row_idx],
                    "other_month": months[col_idx],
                    "overlap": overlap[row_idx, col_idx],
                    "n_regions": np.bincount(month_idx)[row_idx] * is_diagonal,
                    "deviation": np.bincount(month_idx, deviations)[row_idx]
                    * is_diagonal,
                }
            )


def _solve_index(terms: pd.DataFrame) -> pd.DataFrame:
    totals = terms[terms["month_no"] == terms["other_month"]].sort_values("month_no")
    months = totals["month_no"].to_numpy()
    row_idx, col_idx = (
        np.searchsorted(months, terms[name]) for name in ("month_no", "other_month")
    )
    overlap = np.zeros((len(months), len(months)))
    overlap[row_idx, col_idx] = overlap[col_idx, row_idx] = terms["overlap"]

    connected = frontier = months == months[0]
    while frontier.any():
        frontier = overlap[frontier].any(axis=0) & ~connected
        connected = connected | frontier
    free_idx = np.flatnonzero(connected)[1:]

    normal_matrix = np.diag(totals["n_regions"].to_numpy()) - overlap
    deviations = totals["deviation"].to_numpy()
    index = np.where(connected, 100.0, np.nan)
    index[free_idx] *= np.exp(
        np.linalg.solve(normal_matrix[np.ix_(free_idx, free_idx)], deviations[free_idx])
    )
    return totals[["indicator_id", "month_no", "n_regions"]].assign(rent_index=index)
