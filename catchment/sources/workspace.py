"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import hashlib
import tempfile
import threading
import uuid
from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from catchment import __version__
from catchment.session import shuffle_partitions
from catchment.sources.buckets import MAX_BUCKETS, read_bucketed, write_bucketed
from catchment.sources.files import glob_paths
from catchment.sources.sinks import SUCCESS_MARKER_OPTIONS, write_table

_SHARED_FOLDER_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        current_dir = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or current_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="catchment-")
        if not current_dir or urlparse(folder).path not in current_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, lasting_name: str | None = None
) -> str:
    """Return ``out_dir`` if set, else a shared subfolder named by ``lasting_name`` or a UUID."""
    if out_dir:
        return str(out_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/catchment-{lasting_name or uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly materialise a DataFrame and truncate its lineage."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def checkpoint_observing(table: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and collect aggregate metrics in the same pass."""
    observed_df, observation = _observe(table, aggregates)
    return checkpoint(observed_df), observation.get


def write_scratch(table: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Like ``checkpoint_observing``, but materialise the DataFrame as Parquet.

    Iterative self-joins need this: a checkpoint retains its plan's size estimate, which every
    self-join squares, whereas files report their actual size.
    """
    observed_df, observation = _observe(table, aggregates)
    saved_df = write_table(
        observed_df, resolve_output_folder(table.sparkSession, None), "scratch"
    )
    return saved_df, observation.get


def _observe(
    table: DataFrame, aggregates: dict[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = {"rows": "count(*)", **aggregates}
    columns = [F.expr(f"{expr} AS `{name}`") for name, expr in metrics.items()]
    return table.observe(observation, *columns), observation


def list_committed_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the tables in ``folder`` that have a ``_SUCCESS`` marker."""
    return [marker.split("/")[-2] for marker in glob_paths(spark, folder, "*/_SUCCESS")]


def save_or_reuse(
    spark: SparkSession,
    folder: str,
    version: object,
    build: Callable[[], DataFrame],
    bucket_by: str | None = None,
) -> tuple[DataFrame, bool]:
    """Load or build this version of a table in ``folder``, and return it with a cache-hit flag.

    ``version`` is any value with a stable ``repr``. Each attempt writes to a unique path, so
    partial writes are never read and concurrent runs cannot corrupt each other's output.
    Tables with the same ``bucket_by`` column can be joined on it without a shuffle.
    """
    version = version if bucket_by is None else (version, bucket_by)
    if committed_name := _find_committed_version(spark, folder, version):
        path = f"{folder}/{committed_name}"
        if bucket_by is None:
            return spark.read.parquet(path), True
        return (
            read_bucketed(
                spark, path, bucket_by, int(committed_name.rsplit("-", 1)[1])
            ),
            True,
        )
    name = _make_attempt_name(version)
    if bucket_by is None:
        return write_table(build(), folder, name), False
    num_buckets = min(shuffle_partitions(spark), MAX_BUCKETS)
    return (
        write_bucketed(
            build(), f"{folder}/{name}-{num_buckets}", bucket_by, num_buckets
        ),
        False,
    )


def _hash_version(version: object) -> str:
    return hashlib.sha256(repr((__version__, version)).encode()).hexdigest()[:32]


def _make_attempt_name(version: object) -> str:
    return f"{_hash_version(version)}-{uuid.uuid4().hex[:8]}"


def _find_committed_version(
    spark: SparkSession, folder: str, version: object
) -> str | None:
    prefix = _hash_version(version)
    return next(
        (
            name
            for name in list_committed_tables(spark, folder)
            if name.startswith(prefix)
        ),
        None,
    )


class TableCache:
    """Cache for a chain of dependent tables, such as the parts of an index.

    With a ``folder``, tables are persisted there and reused while ``version`` is unchanged.
    A table is reused only with the exact upstream files it was built from. Without a folder,
    tables are cached for the current run only.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, version: object = None
    ):
        self._spark = spark
        self._folder = folder
        self._version = version

    def has(self, name: str) -> bool:
        """Return whether ``name`` is already cached as the next table in the chain."""
        folder = self._folder and f"{self._folder}/{name}"
        return bool(
            folder and _find_committed_version(self._spark, folder, self._version)
        )

    def keep(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self._folder is None:
            return checkpoint(build())
        table, _ = save_or_reuse(
            self._spark, f"{self._folder}/{name}", self._version, build
        )
        self._version = self._version, min(table.inputFiles()).rsplit("/", 2)[1]
        return table

    def keep_partitioned(
        self, name: str, build: Callable[[], DataFrame], schema: str, by: str
    ) -> DataFrame:
        """Cache a table that has no downstream dependents, partitioned by the column ``by``."""
        folder = f"{resolve_output_folder(self._spark, self._folder)}/{name}"
        if not (
            attempt_name := _find_committed_version(self._spark, folder, self._version)
        ):
            attempt_name = _make_attempt_name(self._version)
            writer = build().repartition(by).write.options(**SUCCESS_MARKER_OPTIONS)
            writer.parquet(f"{folder}/{attempt_name}", partitionBy=by)
        return self._spark.read.schema(schema).parquet(f"{folder}/{attempt_name}")

    def branch(self, *settings: object) -> TableCache:
        """Return a child cache keyed on the tables cached so far and on ``settings``."""
        return TableCache(self._spark, self._folder, (self._version, *settings))
