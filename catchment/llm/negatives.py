"""Hard negative mining: find rows with a different label that score nearly as high as a positive.

Vectors are quantised to integers so that scores are exact. Spark performs the top-level splits of
the bulk load, range-partitioning by label and then first coordinate into equal-sized shards. Each
task loads one shard into an R-tree. Anchors are queried in blocks: first against shards with their
own label to find positives, then against all shards to find negatives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from catchment.llm.best_first import NO_SCORE
from catchment.llm.rows import deduplicate_by_id
from catchment.llm.rtree import Probes, RTree
from catchment.llm.scratch import materialize, scratch_folder
from catchment.operators.ranking import require_positive_count, top_k
from catchment.session import TILE_ROWS

# Vectors are much wider than geospatial points, so a shard holds only a fraction of a tile's rows.
SHARDS_PER_TILE = 3
PROBES_PER_BATCH = 256
_SCORE_LIMIT = 2.0**60
_HITS_SCHEMA = "anchor_id bigint, window int, vec_id bigint, score bigint"


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 5,
    window_percent: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """Pair each anchor with its top positives, and each pair with its hardest negatives.

    ``vectors`` has integer ``vec_id`` and ``label`` columns and an ``embedding``. Each component x
    is quantised to floor(``scale`` * x), and a row's score is its inner product with the anchor.
    Rows are ranked by descending score, then ascending id. Positives are the top rows with the
    anchor's label, excluding the anchor. Negatives are the top rows with other labels that score
    within ``window_percent`` of the positive's score, inclusive; with the default window, a
    positive scoring below zero has none. The result has ``anchor_id``, ``positive_id``, a 1-based
    ``rank``, ``negative_id`` and both scores.

    A row is skipped if its id, label or vector is null, or if a component is null, non-finite or
    large enough to overflow a score. Rows are deduplicated by id. Shorter vectors, including empty
    ones, are zero-padded. Empty input gives empty output. Other columns are used only by
    ``is_anchor``.
    """
    require_positive_count(num_positives)
    require_positive_count(num_negatives)
    with scratch_folder(vectors.sparkSession) as scratch:
        rows = materialize(
            _quantize_vectors(vectors, is_anchor, scale), f"{scratch}/rows"
        )
        shards = _Shards(deduplicate_by_id(rows, "vec_id"), f"{scratch}/shards")
        full_range = f"array({NO_SCORE}L) AS lows", f"array({-NO_SCORE}L) AS highs"
        positives = shards.search(
            shards.anchors.selectExpr("*", *full_range), True, num_positives
        )
        agg_expr = expr("sort_array(collect_list(struct(vec_id, score))) AS positives")
        positives = materialize(
            positives.groupBy("anchor_id").agg(agg_expr), f"{scratch}/positives"
        )

        low, high = (
            f"p.score::decimal(19) * {percent} / 100" for percent in window_percent
        )
        windows = shards.anchors.join(positives, expr("vec_id = anchor_id")).selectExpr(
            *shards.anchors.columns,
            f"transform(positives, p -> bigint(ceil({low}))) AS lows",
            f"transform(positives, p -> bigint(floor({high}))) AS highs",
        )
        triplets = shards.search(windows, False, num_negatives).join(
            positives, "anchor_id"
        )
        return materialize(
            triplets.selectExpr(
                "anchor_id",
                "positives[window].vec_id AS positive_id",
                "rank",
                "vec_id AS negative_id",
                "positives[window].score AS positive_score",
                "score AS negative_score",
            )
        )


def _quantize_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    # Spark orders NaN above all numbers, so this check also rejects NaN.
    in_range = f"coalesce(pow({scale} * double(x), 2) * size(embedding) < {_SCORE_LIMIT}D, false)"
    valid_df = vectors.where(
        f"label IS NOT NULL AND forall(embedding, x -> {in_range})"
    )
    return valid_df.select(
        expr("bigint(vec_id) AS vec_id"),
        expr("bigint(label) AS label"),
        expr(f"transform(embedding, x -> int(floor({scale} * double(x)))) AS vector"),
        is_anchor.alias("is_anchor"),
    )


class _Shards:
    """Materialised, range-partitioned rows. The id breaks ties so equal rows do not cause skew."""

    def __init__(self, rows: DataFrame, path: str):
        spark = rows.sparkSession
        shard_size = max(1, TILE_ROWS.of(spark) // SHARDS_PER_TILE)
        num_rows, num_anchors = rows.selectExpr(
            "count(*)", "count_if(is_anchor)"
        ).first()
        self._count = max(
            spark.sparkContext.defaultParallelism, num_rows // shard_size + 1
        )
        self._blocks = num_anchors // shard_size + 1
        partitioned = rows.repartitionByRange(
            self._count, "label", expr("get(vector, 0)"), "vec_id"
        )
        sharded = materialize(
            partitioned.selectExpr("*", "spark_partition_id() AS shard"), path
        )
        self._rows = sharded.drop("is_anchor")
        self.anchors = sharded.where("is_anchor").select("vec_id", "label", "vector")

    def search(self, probes: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top k rows, with their ``rank``, for each score window of each probe."""
        if same_label:
            probes = probes.join(
                self._rows.select("label", "shard").distinct(), "label"
            )
        else:
            probes = probes.selectExpr(
                "*", f"explode(sequence(0, {self._count - 1})) AS shard"
            )
        probes = probes.selectExpr(
            "*", f"int(pmod(xxhash64(vec_id), {self._blocks})) AS block"
        )
        rows = self._rows.selectExpr(
            "*", f"explode(sequence(0, {self._blocks - 1})) AS block"
        )
        num_tasks = self._count * self._blocks
        left, right = (
            df.selectExpr("*", f"shard * {self._blocks} + block AS task")
            .repartitionById(num_tasks, "task")
            .groupBy("task")
            for df in (rows.toDF(*rows.columns), probes.toDF(*probes.columns))
        )
        kernel = partial(search_shard, same_label=same_label, k=k)
        hits = left.cogroup(right).applyInArrow(
            lambda shard, queries: kernel(shard, queries), _HITS_SCHEMA
        )
        return top_k(hits, ["anchor_id", "window"], ["score DESC", "vec_id"], k, "rank")


def search_shard(
    rows: pa.Table, probes: pa.Table, same_label: bool, k: int
) -> pa.Table:
    """Return the top k rows in one shard for each score window of each probe."""
    rows = rows.sort_by("vec_id")
    hits = [np.empty((4, 0), np.int64)]
    if len(rows) and len(probes):
        width = min(
            _max_list_length(rows["vector"]), _max_list_length(probes["vector"])
        )
        tree = RTree(_pad_lists(rows["vector"], width, 0), rows["label"].to_numpy())
        num_windows = _max_list_length(probes["lows"])
        for start in range(0, len(probes), PROBES_PER_BATCH):
            batch = probes.slice(start, PROBES_PER_BATCH)
            queries = Probes(
                _pad_lists(batch["vector"], width, 0),
                batch["label"].to_numpy(),
                pc.index_in(batch["vec_id"], rows["vec_id"]).fill_null(-1).to_numpy(),
                _pad_lists(batch["lows"], num_windows, 1),
                _pad_lists(batch["highs"], num_windows, 0),
                same_label,
            )
            probe_idx, *hit_fields = tree.search(queries, k)
            hits.append(np.stack([start + probe_idx, *hit_fields]))
    probe_idx, window_idx, row_idx, scores = np.concatenate(hits, axis=1)
    return pa.table(
        {
            "anchor_id": probes["vec_id"].take(probe_idx),
            "window": window_idx.astype(np.int32),
            "vec_id": rows["vec_id"].take(row_idx),
            "score": scores,
        }
    )


def _max_list_length(lists: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(lists)).as_py()


def _pad_lists(lists: pa.ChunkedArray, width: int, fill_value: int) -> np.ndarray:
    """Return a matrix with one row per list, padded or truncated to ``width``."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    mask = np.arange(width) < lengths[:, None]
    positions = (np.cumsum(lengths) - lengths)[:, None] + np.arange(width)
    padded = np.full(mask.shape, fill_value, np.int64)
    padded[mask] = lists.flatten().to_numpy()[positions[mask]]
    return padded
