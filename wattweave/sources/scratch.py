"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import atexit
import gc
import tempfile
import threading
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from wattweave.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Shorter steps leave too little temporary data to justify a garbage collection pause.
_LONG_STEP_SECONDS = 15
# Python notifies the JVM of released references once per second.
_HANDOVER_SECONDS = 1.2

_lock = threading.Lock()
_process_folders: dict[str, str] = {}
_cleanup = ExitStack()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="wattweave-")
        )
    return configured_dir or context.getCheckpointDir()


def _get_process_folder(spark: SparkSession) -> Folder:
    if scope_path := _scope.get():
        return Folder(spark, scope_path)
    with _lock:
        root = _get_scratch_root(spark)
        if root not in _process_folders:
            _process_folders[root] = _cleanup.enter_context(
                Folder(spark, root).temporary_child("wattweave")
            ).path
    return Folder(spark, _process_folders[root])


def allocate_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique path in the shared folder, removed when its `scratch_scope` (if any) or the process exits."""
    return _get_process_folder(spark) / f"{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread staged in the block, so long-running jobs do not accumulate files."""
    with _get_process_folder(spark).temporary_child("scope") as folder:
        token = _scope.set(folder.path)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def releasing(spark: SparkSession) -> Iterator[None]:
    """Trigger cleanup of unreferenced shuffle files and checkpoints after a long step.

    Spark detects them only during driver garbage collection, which an idle driver may delay for 30 minutes.
    """
    start_time = time.monotonic()
    yield
    if time.monotonic() - start_time >= _LONG_STEP_SECONDS:
        # A completed query plan survives the first garbage collection.
        for _ in range(2):
            gc.collect()
            time.sleep(_HANDOVER_SECONDS)
            spark._jvm.System.gc()


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, mode: str = "error"
) -> None:
    """Write zstd-compressed Parquet, by default to a new folder, and free temporary disk space after a long write."""
    writer = rows.write.mode(mode).option("compression", "zstd")
    with releasing(rows.sparkSession):
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as Parquet so that later reads benefit from column pruning and predicate pushdown."""
    path = allocate_scratch_folder(rows.sparkSession, label).path
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_preserving_partitions(
    dfs: Iterable[DataFrame], num_partitions: int, folder: Folder
) -> DataFrame:
    """Materialize `dfs` like `stage`, but preserve partitioning and row order like `pin`.

    The DataFrames are computed sequentially. Each must have `num_partitions` partitions, and no two may
    populate the same one. `folder` is an unused path from `allocate_scratch_folder`, passed in so that it can
    outlive the scratch scope of the inputs.
    """
    first_df, *other_dfs = dfs
    reader = first_df.sparkSession.read.schema(first_df.schema)
    for df in (first_df, *other_dfs):
        write_parquet(df, folder.path, mode="append")
    partition_dfs = (
        reader.parquet(*folder.find(f"part-{i:05}-*")).coalesce(1)
        for i in range(num_partitions)
    )
    # A union of only single-partition inputs would run as one task, so start from a scan with zero partitions.
    return reduce(DataFrame.union, partition_dfs, reader.parquet())


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, preserving partitioning and row order for later full scans."""
    with _lock:
        _get_scratch_root(rows.sparkSession)
    # Run a copy of the plan so that the caller's `rows` does not retain references to its shuffle files.
    with releasing(rows.sparkSession):
        return rows.select("*").checkpoint()


@atexit.register
def _remove_process_folders() -> None:
    # If the JVM has already shut down, cleanup is left to the cluster's retention policy.
    with suppress(Py4JError, ConnectionError):
        _cleanup.close()
