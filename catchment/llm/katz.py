"""An n-gram language model with Katz backoff, for corpus-scale training and scoring.

The model is unpruned: every word and n-gram is counted, Good-Turing discounted and saved in one
Parquet table, partitioned by ``part`` and split into shards of bounded size. Scoring routes each
token to the single shard that holds its entire backoff chain. See ``backoff`` for the layout and
``gram_rows`` for the schema.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, spark_partition_id

from catchment.functions.sql import nested_literal
from catchment.llm.backoff import (
    COUNT_UNITS,
    LOG_UNITS,
    SHARD_GROUPS,
    Backoff,
    ShardLayout,
    collect_scores,
    good_turing_discounts,
)
from catchment.llm.gram_rows import context_columns, explode_records, per_shard
from catchment.llm.scratch import dropping_shuffles, materialize, scratch_folder
from catchment.llm.vocabulary import (
    ID_WRITE_OPTIONS,
    Vocabulary,
    map_blocks,
    two_level_lists,
)
from catchment.operators.joins import lookup_join
from catchment.session import broadcast_if_small, shuffle_partitions

# A shard with more than this multiple of its target token count is scored by several tasks.
_SKEW_FACTOR = 4


class KatzModel:
    """A Katz backoff model persisted in its vocabulary's folder."""

    def __init__(self, vocabulary: Vocabulary):
        self._spark = vocabulary.words.sparkSession
        self._folder = vocabulary.folder
        order, shard_tokens, discounts = self._spark.read.parquet(
            f"{self._folder}/katz"
        ).first()
        self._backoff = Backoff(
            ShardLayout(vocabulary.counts, order, shard_tokens), discounts
        )
        self._tables = _SavedTables(vocabulary, self._backoff.layout)

    @classmethod
    def train(
        cls,
        vocabulary: Vocabulary,
        blocks: DataFrame,
        order: int = 3,
        discount_cutoff: int = 5,
        shard_tokens: int = 2**19,
    ) -> KatzModel:
        """Train on the encoded documents that the vocabulary was built from.

        Counts up to ``discount_cutoff`` are discounted. For every context, the probabilities of
        all words, the end token and the unknown token sum to one. ``shard_tokens`` controls
        per-task memory and does not affect scores. A folder can hold only one model.
        """
        if order < 2 or discount_cutoff < 1:
            raise ValueError(
                "A backoff model has bigrams at least, and discounts some counts."
            )
        layout = ShardLayout(vocabulary.counts, order, shard_tokens)
        tables = _SavedTables(vocabulary, layout)
        block_counts = _with_shard_group(
            map_blocks(blocks, layout.count_block, layout.rows.schema)
        )
        tables.build(
            block_counts, 1, layout.count_shard, "counts_2", layout.count_split
        )

        backoff = Backoff(
            layout, _compute_count_stats(vocabulary, tables, layout, discount_cutoff)
        )
        for n in range(2, order + 1):
            if n == order:
                input_rows = tables.read(f"counts_{n}", *_parts_up_to(n - 1))
            else:
                # Only words split across shards need a pass per order. They come first in a row.
                input_rows = tables.read(
                    f"counts_{n}", f"counts_{n - 1}", f"contexts_{n - 1}"
                )
                input_rows = input_rows.where(get("before_1", 0) < layout.split_words)
            tables.build(
                input_rows,
                n - 1,
                partial(backoff.weigh_shard, order=n),
                f"contexts_{n}",
                partial(backoff.weigh_split, order=n),
            )
        # Write the settings last so that a partially trained model cannot be loaded.
        settings = {
            "order": order,
            "shard_tokens": shard_tokens,
            "discounts": backoff.discounts,
        }
        row = (lit(value).alias(name) for name, value in settings.items())
        materialize(
            blocks.sparkSession.range(0, 1, 1, 1).select(*row),
            f"{vocabulary.folder}/katz",
        )
        return cls(vocabulary)

    def score(self, blocks: DataFrame, waves: int = SHARD_GROUPS) -> DataFrame:
        """Return the ``doc_id`` and ``score`` (log10 probability) of each encoded document.

        Scores are always finite. An empty text is scored on its end token, all unseen words map
        to one unknown token, and a model trained on no text returns 0. Shards are processed in
        sequential ``waves``, so only one wave has shuffle files on disk at a time.
        """
        backoff = self._backoff
        layout = self._backoff.layout
        skewed_shards = self._spark.read.parquet(f"{self._folder}/crowded")
        skewed_shards = broadcast_if_small(skewed_shards, skewed_shards.count())

        def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
            joined = rows.join(skewed_shards, "shard", "left").fillna(1, "lanes")
            return joined.select(
                *layout.rows.schema.names, expr(f"{salt_expr} AS lane")
            )

        saved = self._tables.read(*_parts_up_to(layout.order))
        score_shard = partial(
            backoff.answer, collectors=2 * shuffle_partitions(self._spark)
        )
        with scratch_folder(self._spark) as folder:
            partial_sums = []
            for wave, groups in enumerate(_plan_waves(layout, waves)):
                queries = map_blocks(
                    blocks, partial(backoff.ask, groups=groups), layout.rows.schema
                )
                # Salt (``lane``) by source partition id so a retried task routes tokens identically.
                queries = add_salt(
                    queries.withColumn("task", spark_partition_id()), "task % lanes"
                )
                model = add_salt(
                    _filter_shard_groups(saved, groups),
                    "explode(sequence(0, lanes - 1))",
                )
                shard_scores = per_shard(
                    model.union(queries), score_shard, layout.rows.schema
                )
                doc_scores = per_shard(
                    shard_scores, collect_scores, "doc_id long, units long"
                )
                partial_sums.append(materialize(doc_scores, f"{folder}/{wave}"))
            totals = _sum_per_document(reduce(DataFrame.union, partial_sums))
            return materialize(
                totals.selectExpr("doc_id", f"units / {LOG_UNITS} AS score")
            )

    def probabilities(self, order: int) -> DataFrame:
        """Return each observed n-gram of ``order`` >= 2 with its ``count`` and ``log_probability``.

        ``word`` follows ``before_1``, which follows ``before_2``, and so on. All are vocabulary
        ids. ``log_probability`` is the log10 of the discounted probability.
        """
        join_keys = context_columns(order)
        counts = self._records("counts", order)
        discounts = self._backoff.discounts[order - 1]
        discount = f"{nested_literal(discounts, 'array<bigint>')}[least(count, {len(discounts) - 1})]"
        probability = f"(count - {discount} / {COUNT_UNITS}) / divisor"
        return lookup_join(
            counts, self._records("contexts", order), join_keys, "inner"
        ).selectExpr(
            *join_keys, "word", "count", f"log10({probability}) AS log_probability"
        )

    def backoff_weights(self, order: int) -> DataFrame:
        """Return each observed context of ``order`` >= 2 with its backoff ``log_weight``."""
        return self._records("contexts", order).selectExpr(
            *context_columns(order), f"log_weight / {LOG_UNITS} AS log_weight"
        )

    def _records(self, kind: str, order: int) -> DataFrame:
        """Read a part as flat rows, deduplicating those replicated across a split word's shards."""
        layout = self._backoff.layout
        if not 2 <= order <= layout.order:
            raise ValueError(
                f"This model has tables of the orders 2 to {layout.order}."
            )
        part = f"{kind}_{order}"
        is_split = col("before_1") < layout.split_words
        rows = explode_records(self._tables.read(part), part).drop("shard")
        return rows.where(~is_split).union(rows.where(is_split).distinct())


def _parts_up_to(order: int) -> list[str]:
    return [
        f"{kind}_{n}" for kind in ("counts", "contexts") for n in range(2, order + 1)
    ]


def _plan_waves(layout: ShardLayout, max_waves: int) -> list[list[int]]:
    """Distribute the shard groups round-robin across at most ``max_waves`` waves."""
    if max_waves < 1:
        raise ValueError("The shards need one wave at least.")
    groups = list(range(min(SHARD_GROUPS, layout.shards)))
    return [groups[start::max_waves] for start in groups[:max_waves]]


def _with_shard_group(rows: DataFrame) -> DataFrame:
    return rows.withColumn("shard_group", col("shard") % SHARD_GROUPS)


def _filter_shard_groups(saved: DataFrame, groups: list[int]) -> DataFrame:
    return saved.where(col("shard_group").isin(groups)).drop("shard_group")


def _sum_per_document(partial_scores: DataFrame) -> DataFrame:
    return partial_scores.groupBy("doc_id").agg(expr("sum(units) AS units"))


class _SavedTables:
    """Reader and writer for a model's partitioned Parquet table."""

    def __init__(self, vocabulary: Vocabulary, layout: ShardLayout):
        self._spark = vocabulary.words.sparkSession
        self._path = f"{vocabulary.folder}/ngrams"
        self._layout = layout
        self._schema = layout.rows.schema
        self._mode = "errorifexists"

    def read(self, *parts: str) -> DataFrame:
        schema = self._layout.rows.schema.add("shard_group", "integer")
        rows = self._spark.read.schema(schema).parquet(self._path)
        return rows.where(col("part").isin(*parts))

    def build(
        self,
        rows: DataFrame,
        waves: int,
        shard_fn: Callable,
        part: str,
        merge_fn: Callable,
    ) -> None:
        """Write each shard's ``shard_fn`` output, then the merged partial sums of ``part``."""
        for groups in _plan_waves(self._layout, waves):
            tasks = self._tasks(groups)
            self._append(
                per_shard(
                    _filter_shard_groups(rows, groups), shard_fn, self._schema, tasks
                )
            )
        if self._layout.split_words:
            self._append(
                per_shard(self.read(f"partial_{part}"), merge_fn, self._schema)
            )

    def _tasks(self, groups: list[int]) -> tuple[int, Column]:
        """Return a partition count and a partition id expression that spread shards evenly.

        Each task handles a single shard group, because it writes separate files per group.
        """
        tasks_per_group = -(
            -min(self._layout.shards, shuffle_partitions(self._spark)) // SHARD_GROUPS
        )
        group = f"array_position({nested_literal(groups, 'array<bigint>')}, shard % {SHARD_GROUPS}) - 1"
        task = f"int(({group}) * {tasks_per_group} + (shard DIV {SHARD_GROUPS}) % {tasks_per_group})"
        return len(groups) * tasks_per_group, expr(task)

    def _append(self, rows: DataFrame) -> None:
        writer = _with_shard_group(rows).write
        with dropping_shuffles(self._spark), two_level_lists(self._spark):
            writer.options(**ID_WRITE_OPTIONS).parquet(
                self._path, self._mode, ["part", "shard_group"]
            )
        self._mode = "append"


def _compute_count_stats(
    vocabulary: Vocabulary,
    tables: _SavedTables,
    layout: ShardLayout,
    discount_cutoff: int,
) -> list[list[int]]:
    """Save the list of skewed shards and return the Good-Turing discounts for each order."""
    parts = [f"frequencies_{n}" for n in range(2, layout.order + 1)]
    histograms = [explode_records(tables.read(part), part) for part in parts]

    n_salts = expr(
        f"ceil(sum(count * grams) / {_SKEW_FACTOR * layout.shard_tokens}) AS lanes"
    )
    shard_loads = histograms[-1].groupBy("shard").agg(n_salts)
    materialize(shard_loads.where("lanes > 1"), f"{vocabulary.folder}/crowded")

    words = vocabulary.counts
    is_rare = col("count") <= discount_cutoff + 1
    unigrams = dict(
        zip(words.counts.tolist(), (words.firsts[1:] - words.firsts[:-1]).tolist())
    )
    ngrams = (
        dict(df.where(is_rare).groupBy("count").sum("grams").collect())
        for df in histograms
    )
    return [
        good_turing_discounts(histogram, discount_cutoff)
        for histogram in (unigrams, *ngrams)
    ]
