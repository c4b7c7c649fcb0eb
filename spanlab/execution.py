"""Job execution utilities, including shared scratch storage and lineage truncation."""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanlab.sources.filesystem import temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Caps the session's broadcast threshold, since compressed text is several times larger in memory.
MAX_BROADCAST_BYTES = 16 * 2**20
# Repetitive essays have unbounded compression ratios, so measure these columns before broadcasting.
LONG_COLUMNS = frozenset({"essay_text", "essay_ids"})
MAX_LONG_COLUMN_BYTES = 128 * 2**20
# Minimum input size that justifies a separate task, and Spark's default maximum per task.
MIN_TASK_BYTES = 128 * 2**10
MAX_TASK_BYTES = 128 * 2**20
# Sentinel that Spark reports when an input's size is unknown.
UNKNOWN_SIZE = 2**63 - 1
# Codec for tables of text or token ids, which Snappy compresses poorly.
TEXT_CODEC = "zstd"
# Upstream shuffle files are no longer needed once a table has been written.
SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}

_table_folder: ContextVar[str | None] = ContextVar("table_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder that is
    removed when the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="spanlab-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """On exit, delete the tables written by :func:`materialize` inside this context.

    DataFrames may lazily read those tables, so write or collect results before exiting, or pass
    them to the yielded function, which materializes a table that outlives the context.
    """
    outer_context = copy_context()
    with temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
        reset_token = _table_folder.set(temp_dir)
        try:
            yield lambda rows, **kwargs: outer_context.copy().run(
                materialize, rows, **kwargs
            )
        finally:
            _table_folder.reset(reset_token)


def cleans_up(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in :func:`temporary_tables`. Its result must depend only on its own outputs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with temporary_tables(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(
    rows: DataFrame, compress: bool | str = True, group_rows: int | None = None
) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so they survive executor loss.

    Unlike a checkpoint, the table is compact, supports column pruning and has a known size.
    ``compress`` is a boolean or a codec name. Disable it when duplicates are adjacent: scans are
    split by bytes, so highly compressed files could end up in a single task. For very wide rows,
    set ``group_rows`` to cap the row group size and thus how many rows a task reads at once.
    """
    path = write_intermediate(rows, compress, group_rows)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_intermediate(
    rows: DataFrame, compress: bool | str = True, group_rows: int | None = None
) -> str:
    """Write an intermediate Parquet table and return its path. See :func:`materialize`."""
    path = new_intermediate_path(rows.sparkSession, "table")
    options = (
        {} if compress else {"compression": "none", "parquet.enable.dictionary": False}
    )
    if isinstance(compress, str):
        options["compression"] = compress
    if group_rows is not None:
        options["parquet.block.row.count.limit"] = group_rows
    with session_defaults(rows.sparkSession, SHUFFLE_CLEANUP):
        rows.write.options(**options).parquet(path)
    return path


def new_intermediate_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique shared path, cleaned up by the enclosing :func:`temporary_tables`, if any."""
    return (
        f"{_table_folder.get() or get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's inputs; very large if any size is unknown."""
    return sum(int(str(leaf.stats().sizeInBytes())) for leaf in _get_plan_leaves(rows))


def is_broadcastable(table: DataFrame) -> bool:
    """Check whether a table's total input size is within the session's broadcast threshold.

    Spark's own check uses an estimate that multiplies the sizes of joined inputs.
    """
    conf = table.sparkSession._jsparkSession.sessionState().conf()
    if estimate_input_bytes(table) > min(
        conf.autoBroadcastJoinThreshold(), MAX_BROADCAST_BYTES
    ):
        return False
    return (
        LONG_COLUMNS.isdisjoint(table.columns)
        or _estimate_long_column_bytes(table) <= MAX_LONG_COLUMN_BYTES
    )


def _estimate_long_column_bytes(table: DataFrame) -> int:
    """Return the uncompressed size of ``LONG_COLUMNS`` across all of a table's inputs."""
    spark, total_bytes = table.sparkSession, 0
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    for leaf in _get_plan_leaves(table):
        leaf_df = DataFrame(dataset_class.ofRows(spark._jsparkSession, leaf), spark)
        for name in LONG_COLUMNS.intersection(leaf_df.columns):
            total_bytes += (
                leaf_df.coalesce(1).agg(F.sum(octet_length(name))).first()[0] or 0
            )
    return total_bytes


def _get_plan_leaves(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def get_default_task_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_scan_task_bytes(spark: SparkSession) -> int:
    """Return the session's maximum partition size for file scans, in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_task_count(rows: DataFrame, task_bytes: int) -> int:
    """Estimate one task per ``task_bytes`` of input, at least :func:`get_default_task_count`."""
    size = estimate_input_bytes(rows)
    return max(
        get_default_task_count(rows.sparkSession),
        size // task_bytes if size < UNKNOWN_SIZE else 0,
    )


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition before a CPU-heavy step if there are too few input files to use all cores.

    Inputs that are large or have many files are returned unchanged to avoid an extra shuffle.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    size = estimate_input_bytes(rows)
    n_tasks = min(n_cores, size // MIN_TASK_BYTES)
    needs_repartition = (
        size <= n_cores * MAX_TASK_BYTES and 0 < len(rows.inputFiles()) < n_tasks
    )
    return rows.repartition(n_tasks) if needs_repartition else rows


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame (e.g. one row per model), raising if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid a Python task per core."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build one literal from a large list or dict; ``lit`` would make a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set in the session config."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(*actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
