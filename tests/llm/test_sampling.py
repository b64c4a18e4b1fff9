from __future__ import annotations

import numpy as np

from catchment.llm.sampling import stratified_sample, greedy_fill_mask


def test_samples_strata_round_robin_by_lowest_sampling_key(spark):
    stratum_expr = "CASE WHEN id < 5 THEN 'few' WHEN id < 2000 THEN 'some' ELSE 'hot' END AS stratum"
    df = spark.range(30_000).selectExpr(
        stratum_expr, "xxhash64(least(id, 20000)) AS ticket"
    )
    keys_by_stratum = (
        df.distinct().toPandas().sort_values("ticket").groupby("stratum")["ticket"]
    )
    sample = stratified_sample(df, 100, total=105).groupby("stratum")
    assert sample["stratum_rows"].first().to_dict() == {
        "few": 5,
        "some": 1_995,
        "hot": 28_000,
    }
    assert [keys.tolist() for _, keys in sample["ticket"]] == [
        keys.tolist()[:50] for _, keys in keys_by_stratum
    ]
    assert (
        len(stratified_sample(df, 20)) == 45
        and stratified_sample(df.limit(0), 20, 20).empty
    )


def test_greedy_fill_skips_rows_exceeding_remaining_budget():
    assert greedy_fill_mask(np.array([4, 9, 5, 2, 1]), 10).tolist() == [
        True,
        False,
        True,
        False,
        True,
    ]
