"""Deterministic, size-limited sampling of training data."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, struct

# Oversample each stratum by this factor, plus a few rows, to allow for sampling variance.
_SPARE_SHARE, _SPARE_ROWS = 1.5, 30


def stratified_sample(
    rows: DataFrame,
    rows_per_stratum: int,
    total: int | None = None,
    max_strata: int = 4_096,
) -> pd.DataFrame:
    """Collect the ``rows_per_stratum`` rows with the lowest ``ticket`` in each ``stratum``.

    Expects narrow rows with a precomputed hash in ``ticket``, and deduplicates on it within each
    stratum. The result is ordered round-robin across strata and capped at ``total`` rows, so only
    the largest strata are truncated. Rows are prefiltered by hash before the shuffle, so no task
    has to gather a whole stratum. Adds a ``stratum_rows`` column.
    """
    count_exprs = expr("count(*) AS stratum_rows"), expr(
        "approx_count_distinct(ticket) AS tickets"
    )
    counts = rows.groupBy("stratum").agg(*count_exprs).limit(max_strata + 1).toArrow()
    if len(counts) > max_strata:
        raise ValueError(f"Expected at most {max_strata} classes.")
    num_rounds = (
        rows_per_stratum
        if total is None
        else min(
            rows_per_stratum,
            _count_sampling_rounds(counts["tickets"].to_numpy(), total),
        )
    )
    candidates = (
        rows.join(broadcast(rows.sparkSession.createDataFrame(counts)), "stratum")
        .where(
            f"(ticket / pow(2, 64) + 0.5) * tickets <= {_SPARE_SHARE * num_rounds + _SPARE_ROWS}"
        )
        .groupBy("stratum", "ticket")
        .agg(F.min(struct(*rows.columns, "stratum_rows")).alias("row"))
    )
    sample = (
        candidates.select("row.*")
        .toArrow()
        .to_pandas()
        .sort_values(["ticket", "stratum"])
    )
    stratum_rank = sample.groupby("stratum").cumcount().to_numpy()
    round_robin_order = np.argsort(stratum_rank, kind="stable")[
        : np.count_nonzero(stratum_rank < rows_per_stratum)
    ]
    return sample.iloc[round_robin_order[:total]].reset_index(drop=True)


def _count_sampling_rounds(sizes: np.ndarray, total: int) -> float:
    """Return the number of round-robin passes needed to draw ``total`` rows from these strata."""
    for strata_left, size in zip(range(len(sizes), 0, -1), np.sort(sizes)):
        if strata_left == 1 or size * strata_left >= total:
            return total / strata_left
        total -= size
    return 0


def greedy_fill_mask(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return a mask that greedily selects, in order, each row that fits the remaining capacity."""
    selected = np.zeros(len(sizes), bool)
    for row, size in enumerate(sizes):
        if size <= capacity:
            selected[row], capacity = True, capacity - size
    return selected
