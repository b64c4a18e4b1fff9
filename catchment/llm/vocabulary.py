"""Build a full corpus vocabulary, ranked by descending frequency, and encode texts as word ids.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text.
Because ids are ordered by frequency, they compress well, and any task can look up a word's count
in a small table of the distinct counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, StructType

from catchment.functions.sql import nested_literal
from catchment.kernels.arrays import list_array
from catchment.llm.rows import (
    freeze_imports,
    select_id_and_text,
    map_batches,
    deduplicate_by_id,
)
from catchment.llm.scratch import materialize, scratch_folder
from catchment.llm.words import (
    xxhash64_words,
    lengths_to_offsets,
    lengths_to_segment_ids,
    split_words,
)
from catchment.operators.joins import lookup_join
from catchment.session import BROADCAST_ROWS

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
# Parquet options for word id arrays, whose cardinality is too high for dictionary encoding.
ID_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**25),
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
_LEGACY_PARQUET_CONF = "spark.sql.parquet.writeLegacyFormat"
# monotonically_increasing_id() stores the partition id above this many low-order bits.
_ROW_BITS = 33


@contextmanager
def two_level_lists(spark: SparkSession) -> Iterator[None]:
    """Temporarily write null-free arrays as two-level Parquet lists, with no group per element."""
    previous_value = spark.conf.get(_LEGACY_PARQUET_CONF, None)
    spark.conf.set(_LEGACY_PARQUET_CONF, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_LEGACY_PARQUET_CONF)
        else:
            spark.conf.set(_LEGACY_PARQUET_CONF, previous_value)


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded word counts, indexed by word id.

    Each word in the run starting at ``firsts[i]`` occurs ``counts[i]`` times. The last entry is
    the unknown word. A corpus of N tokens has fewer than sqrt(2N) distinct counts.
    """

    firsts: np.ndarray
    counts: np.ndarray

    @property
    def size(self) -> int:
        """The number of distinct tokens, which is also the id of the unknown word."""
        return int(self.firsts[-1])

    @property
    def tokens(self) -> int:
        return int(np.diff(self.firsts) @ self.counts[:-1])

    @property
    def id_type(self) -> pa.DataType:
        return pa.int32() if self.size < 2**31 else pa.int64()

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[self.runs(ids)]

    def runs(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's index into ``counts``.

        The ``len(ids)`` most frequent words use a lookup table; the rest use binary search.
        """
        lookup = lengths_to_segment_ids(
            np.diff(self.firsts.clip(max=len(ids)), append=len(ids))
        )
        run_idx = lookup.take(ids, mode="clip")
        rare_positions = np.flatnonzero(ids >= len(ids))
        run_idx[rare_positions] = (
            np.searchsorted(self.firsts, ids[rare_positions], "right") - 1
        )
        return run_idx

    def more_than(self, count: int) -> int:
        """Count the words occurring more than ``count`` times. Their ids are all below the result."""
        return int(self.firsts[np.count_nonzero(self.counts > count)])


@dataclass(frozen=True)
class Block:
    """A batch of texts as a flat array of word ids. Each text has at least the end token."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray


def map_blocks(
    encoded: DataFrame,
    func: Callable[[Block], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each batch of encoded documents, passed as a ``Block``."""

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        freeze_imports()
        fields = (
            batch["doc_id"],
            batch["tokens"].value_lengths(),
            batch["tokens"].flatten(),
        )
        return func(Block(*(field.to_numpy().astype(np.int64) for field in fields)))

    return map_batches(encoded, process_batch, schema)


class Vocabulary:
    """A saved vocabulary. ``words`` has the ``word``, ``count`` and ``word_id`` of each token."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        vocab = spark.read.parquet(f"{folder}/vocabulary")
        vocab = vocab.selectExpr("*", f"int(shiftright(serial, {_ROW_BITS})) AS slice")
        partition_sizes = Counter({0: 0})
        count_histogram = Counter()
        for partition_id, count, num_words in (
            vocab.groupBy("slice", "count").count().collect()
        ):
            partition_sizes[partition_id] += num_words
            count_histogram[count] += num_words
        offsets = lengths_to_offsets(
            [partition_sizes[i] for i in range(max(partition_sizes) + 1)]
        ).tolist()
        word_id_expr = f"{nested_literal(offsets, 'array<bigint>')}[slice] + serial % {2**_ROW_BITS}"
        self.words = vocab.selectExpr("word", "count", f"{word_id_expr} AS word_id")
        counts = sorted(count_histogram, reverse=True)
        first_ids = lengths_to_offsets(
            [count_histogram[count] for count in counts]
        ).astype(np.int64)
        self.counts = WordCounts(first_ids, np.array([*counts, 0]))

    @classmethod
    def count(cls, docs: DataFrame, folder: str) -> Vocabulary:
        """Deduplicate documents by id, count tokens and save the vocabulary to a new folder."""
        texts = deduplicate_by_id(select_id_and_text(docs))
        partial_counts = map_batches(texts, _count_words, "word string, count bigint")
        totals = partial_counts.groupBy("word").agg(expr("sum(count) AS count"))
        sorted_totals = totals.sort(desc("count"), "word")
        vocab = sorted_totals.withColumn("serial", monotonically_increasing_id())
        materialize(vocab, f"{folder}/vocabulary")
        return cls(docs.sparkSession, folder)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode and save documents as ``doc_id`` and ``tokens``, an array of word ids.

        A bounded lookup table of the most frequent words is sent to each task, and the remaining
        words are resolved with a join. Null text is treated as empty. Rows with a null id are
        dropped and the rest are deduplicated by id. Other columns are ignored.
        """
        spark = docs.sparkSession
        is_frequent = col("word_id") < BROADCAST_ROWS.of(spark)
        frequent_words = self.words.where(is_frequent).selectExpr(
            "word_id", "xxhash64(word) AS hash"
        )
        hashes = frequent_words.toArrow().sort_by("word_id")["hash"].to_numpy()
        encode_batch = partial(
            _encode_frequent_words,
            frequent=pd.Index(hashes.view(np.uint64)),
            counts=self.counts,
        )
        texts = deduplicate_by_id(select_id_and_text(docs))
        tokens_type = ArrayType(
            from_arrow_type(self.counts.id_type), containsNull=False
        )
        schema = StructType().add("doc_id", "long").add("tokens", tokens_type)
        schema_with_rare = StructType(
            [*schema, *StructType.fromDDL("rare array<string>")]
        )
        partly_encoded = map_batches(texts, encode_batch, schema_with_rare)
        if len(hashes) == self.counts.size:
            return _save_ids(partly_encoded.drop("rare"))
        with scratch_folder(spark) as folder:
            partly_encoded = _save_ids(partly_encoded, f"{folder}/drafts")
            rare_words = partly_encoded.selectExpr(
                "doc_id", "posexplode(rare) AS (place, word)"
            )
            # Repartition first: the join spreads a document's words across partitions, so
            # map-side aggregation would only build tiny lists.
            rare_ids = (
                lookup_join(
                    rare_words, self.words.where(~is_frequent), ["word"], "inner"
                )
                .repartition("doc_id")
                .groupBy("doc_id")
                .agg(expr("collect_list(struct(place, word_id)) AS found"))
            )
            partly_encoded = partly_encoded.drop("rare").join(
                rare_ids, "doc_id", "left"
            )
            encoded = map_batches(
                partly_encoded,
                partial(_encode_rare_words, unknown=self.counts.size),
                schema,
            )
            return _save_ids(encoded)

    def unigram_scores(self, encoded: DataFrame, smoothing: float = 0.1) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` and additively smoothed log10 probability per document."""
        score_block = partial(_unigram_scores, counts=self.counts, smoothing=smoothing)
        return map_blocks(
            encoded,
            score_block,
            "doc_id long, n_tokens long, n_known long, score double",
        )


def _save_ids(df: DataFrame, path: str | None = None) -> DataFrame:
    with two_level_lists(df.sparkSession):
        return materialize(df, path, **ID_WRITE_OPTIONS)


def _count_words(docs: pa.RecordBatch) -> pa.RecordBatch:
    freeze_imports()
    word_counts = pc.value_counts(split_words(pc.ascii_lower(docs["text"]))[0])
    end_token_count = pa.array([(END_TOKEN, len(docs))], word_counts.type)
    return pa.record_batch(
        pa.concat_arrays([word_counts, end_token_count]).flatten(), ["word", "count"]
    )


def _encode_frequent_words(
    docs: pa.RecordBatch, frequent: pd.Index, counts: WordCounts
) -> pa.RecordBatch:
    """Encode frequent words. Other words get the unknown id and are listed in order in ``rare``."""
    words, lengths = split_words(pc.ascii_lower(docs["text"]))
    encoded = words.dictionary_encode()
    distinct_words = pa.concat_arrays(
        [encoded.dictionary, pa.array([END_TOKEN], words.type)]
    )
    codes = np.insert(
        encoded.indices.to_numpy(), np.cumsum(lengths), len(distinct_words) - 1
    )
    tokens = frequent.get_indexer(xxhash64_words(distinct_words))[codes]
    rare_positions = np.flatnonzero(tokens < 0)
    tokens[rare_positions] = counts.size
    rare_lengths = np.diff(
        np.searchsorted(rare_positions, lengths_to_offsets(lengths + 1))
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "tokens": list_array(lengths + 1, pa.array(tokens, counts.id_type)),
            "rare": list_array(
                rare_lengths, distinct_words.take(codes[rare_positions])
            ),
        }
    )


def _encode_rare_words(drafts: pa.RecordBatch, unknown: int) -> pa.RecordBatch:
    """Replace ``unknown`` placeholders with the rare word ids in the ``found`` column."""
    tokens = drafts["tokens"].flatten().to_numpy().copy()
    lengths = drafts["tokens"].value_lengths().to_numpy()
    rare_positions = np.flatnonzero(tokens == unknown)
    rare_offsets = np.searchsorted(rare_positions, lengths_to_offsets(lengths)[:-1])
    rare_idx, word_ids = (
        field.to_numpy() for field in drafts["found"].flatten().flatten()
    )
    match_counts = drafts["found"].value_lengths().fill_null(0).to_numpy()
    tokens[rare_positions[np.repeat(rare_offsets, match_counts) + rare_idx]] = word_ids
    return pa.record_batch(
        {"doc_id": drafts["doc_id"], "tokens": list_array(lengths, tokens)}
    )


def _unigram_scores(
    block: Block, counts: WordCounts, smoothing: float
) -> pa.RecordBatch:
    run_idx = counts.runs(block.tokens)
    starts = lengths_to_offsets(block.lengths)[:-1]
    probs = (counts.counts + smoothing) / (
        counts.tokens + smoothing * (counts.size + 1)
    )
    return pa.record_batch(
        {
            "doc_id": block.doc_ids,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(
                block.tokens < counts.size, starts, dtype=np.int64
            ),
            "score": np.add.reduceat(np.log10(probs)[run_idx], starts),
        }
    )
