"""Exact k-nearest-neighbour join without a distance limit.

If the targets fit the broadcast threshold, they are broadcast and the places are never shuffled.
Otherwise both sides are partitioned into tiles. Each place is searched in its own tile first, and
then in any other tile whose targets may lie within its k-th nearest distance. Few places need this.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from catchment.functions.sphere import EARTH_RADIUS_M, to_cartesian, located
from catchment.functions.sql import quote_all, quoted
from catchment.kernels.arrays import rebatch
from catchment.kernels.neighbours import (
    QUERY_BATCH_SIZE,
    RANGE_SCALE,
    SearchConfig,
    TargetIndex,
)
from catchment.operators.joins import lookup_join
from catchment.operators.ranking import require_positive_count, top_k
from catchment.operators.tiling import Tiling
from catchment.session import BROADCAST_ROWS, TILE_ROWS, broadcast_if_small
from catchment.sources.workspace import TableCache, checkpoint, checkpoint_observing


@dataclass(frozen=True)
class EligibilityRange:
    """Restricts each place to targets whose range ``first`` to ``last`` contains its ``at`` value.

    All three are integer expressions.
    """

    at: str
    first: str
    last: str

    @classmethod
    def same(cls, column: str) -> EligibilityRange:
        """Match places only to targets with the same value of ``column``."""
        return cls(column, column, column)


class PointIndex:
    """A reusable index of targets for nearest-neighbour lookups.

    Distances are great-circle metres based on ``lon`` and ``lat``, or Euclidean over the
    ``features`` expressions if those are given. They are rounded half up to whole units before
    ranking, and ties go to the lower ``target_id``. ``carry`` names additional numeric target
    columns to return. A ``tolerance`` of (relative, absolute) makes the search approximate: the
    distance at each rank may then exceed the true one by the sum of both tolerances. Targets too
    large to broadcast are tiled and, if ``shelf`` is given, cached there for later runs.
    """

    def __init__(
        self,
        targets: DataFrame,
        target_id: str,
        k: int,
        *,
        carry: Sequence[str] = (),
        eligible: EligibilityRange | None = None,
        features: Sequence[str] | None = None,
        tolerance: tuple[float, float] | None = None,
        shelf: TableCache | None = None,
    ):
        require_positive_count(k)
        spark = targets.sparkSession
        self._eligible = eligible
        self._position = list(features or to_cartesian())
        self._has_position = (
            f"abs({' + '.join(features)}) < 1e300" if features else located()
        )
        self._tile_rows = TILE_ROWS.of(spark)
        self._search = SearchConfig(
            k=k,
            axes=tuple(f"_x{i}" for i in range(len(self._position))),
            fields=(target_id, *carry),
            sphere=None if features else EARTH_RADIUS_M,
            ranged=eligible is not None,
            tolerance=tolerance,
        )
        target_fields = [
            StructField(name, targets.schema[name].dataType)
            for name in self._search.fields
        ]
        self._nearest = StructField(
            "nearest",
            ArrayType(
                StructType([StructField("distance_m", LongType()), *target_fields])
            ),
        )

        columns = [*quote_all(self._search.fields), *self._axis_columns("true")]
        if eligible:
            targets = targets.where(f"{eligible.first} <= {eligible.last}")
            columns += [
                f"bigint({eligible.first}) AS _first",
                f"bigint({eligible.last}) AS _last",
            ]
        targets = targets.where(self._has_position).selectExpr(*columns)

        self._few, shelf = None, (shelf or TableCache(spark)).branch(
            k, columns, self._tile_rows
        )
        if not shelf.has("targets"):
            # Checkpoint and count the targets in one pass. Both join strategies need all of them.
            targets, metrics = checkpoint_observing(targets)
            if metrics["rows"] <= BROADCAST_ROWS.of(spark):
                self._few = TargetIndex(self._search, targets.toArrow())
                return
        self._cut_into_tiles(targets, shelf)

    def attach(self, places: DataFrame) -> DataFrame:
        """Add ``nearest``: up to k (``distance_m``, target id, ``carry``) structs, closest first.

        All input rows are preserved. Places without a valid position get an empty array.
        """
        is_valid, range_exprs = self._has_position, []
        if self._eligible:
            is_valid += f" AND {self._eligible.at} IS NOT NULL"
            range_exprs = [f"bigint({self._eligible.at}) AS _at"]
        queries = places.selectExpr("*", *self._axis_columns(is_valid), *range_exprs)
        search = self._search_tiles if self._few is None else self._search_broadcast
        return search(queries).selectExpr(*quote_all(places.columns), "nearest")

    def _axis_columns(self, condition: str) -> list[str]:
        return [
            f"if({condition}, double({expr}), NULL) AS {name}"
            for expr, name in zip(self._position, self._search.axes)
        ]

    def _search_broadcast(self, places: DataFrame) -> DataFrame:
        """Search each partition using the index in the UDF's closure, which Spark broadcasts."""
        config, index = self._search, self._few
        passthrough_fields = [
            field for field in places.schema if field.name not in config.axes
        ]
        # Approximate search shares work between nearby places, so it benefits from larger batches.
        batch_size = self._tile_rows if config.tolerance else QUERY_BATCH_SIZE

        def search_partition(batches):
            for chunk in rebatch(batches, batch_size):
                result = chunk.append_column("nearest", index.nearest(chunk)[0])
                yield from result.drop_columns(list(config.axes)).to_batches()

        return places.mapInArrow(
            search_partition, StructType([*passthrough_fields, self._nearest])
        )

    def _tiling_axes(self, range_column: str) -> list[str]:
        """Return axes that split by group first; other ranges only split co-located points."""
        if not self._eligible:
            return list(self._search.axes)
        is_grouped = self._eligible.first == self._eligible.last
        scale = RANGE_SCALE if is_grouped else 1 / RANGE_SCALE
        return [*self._search.axes, f"{range_column} * {scale}D"]

    def _box_axes(self, range_column: str) -> list[str]:
        range_axes = [f"{range_column} * {RANGE_SCALE}D"] if self._eligible else []
        return [*self._search.axes, *range_axes]

    def _cut_into_tiles(self, targets: DataFrame, shelf: TableCache) -> None:
        config = self._search
        axes = self._tiling_axes("_first")
        position_cols = [name for name in targets.columns if name not in config.fields]
        lowest_id_targets = top_k(
            targets, position_cols, [quoted(config.fields[0])], config.k
        ).drop("_rank")
        pruned_targets = shelf.keep("targets", lambda: lowest_id_targets)
        self._tiling = Tiling(
            pruned_targets, axes, pruned_targets.count(), self._tile_rows, shelf
        )
        self._tiles = self._tiling.assign(pruned_targets, axes)
        bounds = (self._box_axes(bound) for bound in ("_first", "_last"))
        self._boxes = self._tiling.boxes(self._tiles, *bounds)

    def _search_tiles(self, places: DataFrame) -> DataFrame:
        config = self._search
        axes = self._tiling_axes("_at")
        position_cols = [*config.axes, *(["_at"] if config.ranged else [])]

        def search_tile(queries: pa.Table, targets: pa.Table) -> pa.Table:
            nearest, kth_distance = TargetIndex(config, targets).nearest(queries)
            search_radius = pa.array(config.worth_looking(kth_distance))
            return queries.append_column("nearest", nearest).append_column(
                "_reach", search_radius
            )

        local_results = checkpoint(
            self._meet(self._tiling.assign(places, axes), search_tile)
        )
        crosses_boundary = "_x0 IS NOT NULL AND _reach >= _margin"
        boundary_results = local_results.where(crosses_boundary)
        boundary_queries = boundary_results.selectExpr(
            *position_cols, "_reach", "_tile AS _home"
        ).distinct()
        boundary_queries = self._tiling.in_reach(
            boundary_queries, axes, self._box_axes("_at"), self._boxes
        )
        boundary_queries = boundary_queries.where("_tile != _home").select(
            *position_cols, "_tile", "_reach"
        )
        candidates = self._meet(boundary_queries, search_tile, from_outside=True)
        candidates = candidates.selectExpr(*position_cols, "explode(nearest) AS _offer")
        top_candidates = (
            top_k(candidates, position_cols, ["_offer"], config.k)
            .groupBy(*position_cols)
            .agg(F.expr("collect_list(_offer) AS _offers"))
        )
        merge_expr = f"slice(sort_array(concat(nearest, coalesce(_offers, array()))), 1, {config.k})"
        return local_results.where(f"NOT ({crosses_boundary})").unionByName(
            lookup_join(boundary_results, top_candidates, position_cols)
            .withColumn("nearest", F.expr(merge_expr))
            .drop("_offers")
        )

    def _meet(
        self, places: DataFrame, kernel: Callable, from_outside: bool = False
    ) -> DataFrame:
        """Cogroup places and targets by tile and apply ``kernel``, salting skewed tiles.

        With ``from_outside``, only targets within ``_reach`` of the tile boundary are needed.
        """
        places = checkpoint(
            places.selectExpr("*", "monotonically_increasing_id() AS _row")
        )
        num_salts = F.expr(f"ceil(count(*) / {2 * self._tile_rows}) AS _salts")
        max_radius = F.expr("max(_reach)" if from_outside else "double('inf')").alias(
            "_depth"
        )
        tile_stats = broadcast_if_small(
            places.groupBy("_tile").agg(num_salts, max_radius), self._tiling.count
        )
        salted_places = (
            places.join(tile_stats, "_tile")
            .selectExpr("*", "pmod(xxhash64(_row), _salts) AS _salt")
            .drop("_row", "_salts", "_depth", "_reach")
        )
        replicated_targets = (
            self._tiles.join(tile_stats, "_tile")
            .where("_margin <= _depth")
            .selectExpr(
                "* EXCEPT (_margin, _depth)",
                "explode(sequence(0L, _salts - 1)) AS _salt",
            )
        )
        # Re-alias the columns to avoid self-join ambiguity when places derive from the targets.
        replicated_targets = replicated_targets.toDF(*replicated_targets.columns)
        schema = StructType(
            [*salted_places.schema, self._nearest, StructField("_reach", DoubleType())]
        )
        # Timestamps arrive in the session time zone but must be returned in UTC.
        arrow_schema = to_arrow_schema(schema)

        def search_tile(queries: pa.Table, targets: pa.Table) -> pa.Table:
            return (
                kernel(queries, targets).select(arrow_schema.names).cast(arrow_schema)
            )

        cogrouped = salted_places.groupBy("_tile", "_salt").cogroup(
            replicated_targets.groupBy("_tile", "_salt")
        )
        return cogrouped.applyInArrow(search_tile, schema)


def with_nearest(
    places: DataFrame, targets: DataFrame, target_id: str, k: int, **options
) -> DataFrame:
    """Add a ``nearest`` array to each place. See ``PointIndex`` for semantics and options."""
    return PointIndex(targets, target_id, k, **options).attach(places)
