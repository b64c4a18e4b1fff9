"""Greedy maximum coverage over one region's shortlist of candidate sites."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def select_covering_sites(patches: pa.Table, max_sites: int) -> pa.Table:
    """Select sites greedily until ``max_sites`` is reached or no marginal gain remains.

    ``made`` is the number of sites already selected. Each patch has a ``weight`` and the ``sites``
    that cover it. A ``left_off`` patch is a placeholder for the best site outside the shortlist.
    If that site would be selected, selection stops early and ``cut_short`` is set.
    """
    covering_sites = patches["sites"].combine_chunks()
    patch_idx = covering_sites.value_parent_indices().to_numpy()
    sites, site_idx = np.unique(
        covering_sites.flatten().to_numpy(), return_inverse=True
    )
    excluded = set(site_idx[patches["left_off"].to_numpy()[patch_idx]])
    weight = patches["weight"].to_numpy().copy()
    prior_count = patches["made"][0].as_py()

    selected, gains, stopped_early = [], [], False
    while prior_count + len(selected) < max_sites and weight.any():
        marginal_gain = np.zeros(len(sites), np.int64)
        np.add.at(marginal_gain, site_idx, weight[patch_idx])
        best_idx = marginal_gain.argmax()
        if stopped_early := best_idx in excluded:
            break
        selected.append(sites[best_idx])
        gains.append(marginal_gain[best_idx])
        weight[patch_idx[site_idx == best_idx]] = 0

    return pa.table(
        {
            "region": pa.repeat(patches["region"][0], len(selected)),
            "pick_no": np.arange(
                prior_count + 1, prior_count + len(selected) + 1, dtype=np.int32
            ),
            "site": selected,
            "gain": gains,
            "cut_short": [stopped_early] * len(selected),
        }
    )
