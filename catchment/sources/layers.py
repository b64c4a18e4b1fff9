"""Spatially clustered feature tables that support data skipping for small-area queries.

Rows are sorted along a space-filling curve, across and within files, and row groups are small.
Lines and polygons get bounding box columns, while points use their coordinates. Parquet's min/max
statistics on those columns then act as a spatial index for Spark's filter pushdown. Large
features are clustered separately so they do not widen the row group bounds of small ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from catchment.functions.curve import curve_position
from catchment.functions.polygons import bounds, has_rings, vertex_count
from catchment.functions.sphere import located
from catchment.functions.sql import quoted
from catchment.sources.files import glob_paths
from catchment.sources.sinks import write_table
from catchment.sources.workspace import checkpoint_observing

BBOX_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")
VERTICES_PER_FILE = 2_000_000
ROW_GROUP_ROWS = 8_192
ROW_GROUP_BYTES = 512 * 1_024
# Maximum number of bounding boxes pushed down to the scan for an area of interest.
SEARCH_WINDOWS = 32


def _parts_column(features: DataFrame) -> str | None:
    return next((name for name in ("rings", "paths") if name in features.columns), None)


def _get_bbox_columns(features: DataFrame) -> Sequence[str]:
    return BBOX_COLUMNS if _parts_column(features) else ("lon", "lat", "lon", "lat")


def _row_group_options() -> dict[str, int]:
    return {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
    }


def _cluster_spatially(
    features: DataFrame, vertices_per_file: int, apart_by: str | None
) -> DataFrame:
    """Add bounding boxes and sort by ``apart_by``, size class and space-filling curve position."""
    vertex_count_expr = "1"
    parts_col = _parts_column(features)
    if parts_col:
        features = features.withColumns(
            dict(zip(BBOX_COLUMNS, map(F.expr, bounds(parts_col))))
        )
        vertex_count_expr = f"1 + {vertex_count(parts_col)}"
    west, south, east, north = _get_bbox_columns(features)
    size_class = f"floor(log(8, greatest({east} - {west}, {north} - {south}, 0.125D)))"
    sort_keys = {
        "_size": f"if({located(west, south)}, {size_class}, NULL)",
        "_along": curve_position(f"({west} + {east}) / 2", f"({south} + {north}) / 2"),
    }
    df = features.withColumns({name: F.expr(expr) for name, expr in sort_keys.items()})
    df, metrics = checkpoint_observing(
        df, vertices=f"coalesce(sum({vertex_count_expr}), 0)"
    )
    num_files = metrics["vertices"] // vertices_per_file + 1
    sort_cols = [F.expr(key) for key in (apart_by, *sort_keys) if key]
    partitioned = (
        df.coalesce(1)
        if num_files == 1
        else df.repartitionByRange(num_files, *sort_cols)
    )
    return partitioned.sortWithinPartitions(*sort_cols).drop(*sort_keys)


def write_features(
    features: DataFrame,
    folder: str,
    name: str,
    vertices_per_file: int = VERTICES_PER_FILE,
    apart_by: str | None = None,
) -> DataFrame:
    """Overwrite ``folder/name`` with spatially clustered points, lines or polygons.

    All rows and columns are written, including rows without geometry. The ``apart_by`` expression
    is the leading sort key, so rows with different values are not interleaved. Returns the
    written table with only the input columns.
    """
    clustered_df = _cluster_spatially(features, vertices_per_file, apart_by)
    written_df = write_table(clustered_df, folder, name, **_row_group_options())
    return written_df.select(*map(quoted, features.columns))


def compute_search_windows(polygons: DataFrame) -> list[tuple[float, ...]]:
    """Return a few (west, south, east, north) bounding boxes that together cover all polygons."""
    rings = polygons.where(has_rings()).selectExpr("explode(rings) AS ring")
    bboxes = rings.selectExpr(
        *(
            f"{expr} AS {name}"
            for name, expr in zip(BBOX_COLUMNS, bounds("array(ring)"))
        )
    )
    return [
        tuple(window[1:])
        for window in bboxes.dropna()
        .repartitionByRange(SEARCH_WINDOWS, F.expr(curve_position(*BBOX_COLUMNS[:2])))
        .groupBy(spark_partition_id())
        .agg(*(F.expr(f"{name[:3]}({name})") for name in BBOX_COLUMNS))
        .collect()
    ]


def filter_by_windows(
    layer: DataFrame, windows: Sequence[tuple[float, ...]]
) -> DataFrame:
    """Filter a stored layer to features whose bounding box intersects a search window.

    Filter pushdown skips the row groups outside the windows.
    """
    west, south, east, north = _get_bbox_columns(layer)
    predicates = (
        f"{west} <= {e!r}D AND {east} >= {w!r}D AND {south} <= {n!r}D AND {north} >= {s!r}D"
        for w, s, e, n in windows
    )
    return layer.where(" OR ".join(predicates) or "false")


class LayerStore:
    """Stores layers that share a schema as spatially clustered partitions of one table.

    ``by`` is the partition column, which holds each feature's layer name.
    """

    def __init__(self, spark: SparkSession, path: str, by: str):
        self._spark = spark
        self._path = path
        self._by = by

    def _folders(self) -> dict[str, str]:
        partition_paths = glob_paths(self._spark, self._path, f"{self._by}=*")
        return {unquote(path.rsplit("=", 1)[1]): path for path in partition_paths}

    def names(self) -> list[str]:
        return sorted(self._folders())

    def save(self, features: DataFrame, only: Sequence[str] | None = None) -> None:
        """Overwrite all layers, or ``only`` the named ones, leaving other partitions untouched."""
        if only is not None:
            features = features.where(col(quoted(self._by)).isin(list(only)))
        df = _cluster_spatially(features, VERTICES_PER_FILE, quoted(self._by))
        writer = df.write.partitionBy(self._by).options(**_row_group_options())
        writer = writer.option(
            "partitionOverwriteMode", "static" if only is None else "dynamic"
        )
        writer.parquet(self._path, mode="overwrite")
        if only is not None:
            # Dynamic overwrite skips partitions with no new rows, so clear those explicitly.
            empty_layers = set(only) - {
                name for (name,) in df.select(self._by).distinct().collect()
            }
            for name, folder in self._folders().items():
                if name in empty_layers:
                    df.drop(self._by).limit(0).write.parquet(folder, mode="overwrite")

    def read(self, only: Sequence[str] | None = None) -> DataFrame | None:
        """Read all layers, or ``only`` the named ones without opening other partitions.

        Returns None if no requested layer exists.
        """
        folders = [
            path
            for name, path in self._folders().items()
            if only is None or name in only
        ]
        if not folders:
            return None
        schema = self._spark.read.parquet(folders[0]).schema.add(self._by, "string")
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*folders)
        )
