"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from seatwright.session import using_setting
from seatwright.sources.files import FileSystemClient

_EAGER_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch directories allocated in the innermost active scope, if any.
_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seatwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    path = f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    if (folders := _scope_folders.get()) is not None:
        folders.append(path)
    return path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, this also gives Spark accurate size statistics. An aggregate of a large
    table is then broadcast if it is within the session's threshold, and shuffled otherwise.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _track_scope_folders(folders: list[str] | None) -> Iterator[None]:
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)


class ScratchScope:
    """Handle to an active ``scratch_scope``."""

    def __init__(self, outer_folders: list[str] | None):
        self._outer_folders = outer_folders

    def keep(self, df: DataFrame, prefix: str) -> DataFrame:
        """Materialize a result that must outlive this scope."""
        with _track_scope_folders(self._outer_folders):
            return materialize(df, prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """Track the scratch directories created in this context and delete them on exit.

    Write or ``keep`` results before exiting, as they may depend on those directories. Shuffle files
    are freed as soon as their query finishes, so a long job needs disk only for its largest step.
    """
    scope = ScratchScope(_scope_folders.get())
    folders = []
    try:
        with _track_scope_folders(folders), using_setting(
            spark, _EAGER_SHUFFLE_CLEANUP_CONF, "true"
        ):
            yield scope
    finally:
        for folder in folders:
            FileSystemClient(spark).remove(folder)
