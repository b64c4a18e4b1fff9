"""Group rows into connected components using edges between their deduplicated contents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from catchment.kernels.arrays import matrix
from catchment.kernels.roads import local_roots
from catchment.operators.joins import lookup_join
from catchment.operators.network import connected_components


def spanning_links(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges`` to one edge from each node to its root, preserving the components."""
    return matrix(
        local_roots(pa.table({"a": edges[0], "b": edges[1]}), 0), ("node", "root")
    )


def with_component_ids(
    members: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``: the minimum member id in the connected component of each ``node``."""
    with_roots = lookup_join(members, connected_components(edges), ["node"])
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    component_ids = with_roots.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    return lookup_join(with_roots, component_ids, ["root"]).drop("root")
