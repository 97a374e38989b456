"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once, or that feed the next iteration of a loop, are materialized
there as Parquet. Unlike a cache, the table survives executor loss, later reads benefit from column
pruning, and the planner has accurate size statistics when deciding what to broadcast.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallychain.session import bind_to_session, clone_session
from tallychain.storage.location import Location, ManagedFolder

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_roots: dict[str, ManagedFolder] = {}
_scope_root: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a unique path that is cleaned up when the enclosing scope or the application ends."""
    root = _scope_root.get() or _get_application_root(spark)
    return ManagedFolder.under(Location(spark, root.uri), label)


def _get_application_root(spark: SparkSession) -> ManagedFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_roots:
        root = ManagedFolder.under(
            Location(spark, get_checkpoint_folder(spark)), "tallychain"
        )
        root.remove_at_exit()
        _application_roots[app_id] = root
    return _application_roots[app_id]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Callers must save their results elsewhere."""
    root = new_scratch_folder(spark, "scope")
    token = _scope_root.set(root)
    try:
        yield
    finally:
        _scope_root.reset(token)
        root.remove()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, in the ``reader`` session if given."""
    return _write(rows, new_scratch_folder(reader or rows.sparkSession, "step"))


def materialize_large(rows: DataFrame) -> DataFrame:
    """Run :func:`materialize` on a shuffle-heavy step and delete its shuffle files afterwards.

    Otherwise the files fill the executors' disks until garbage collection triggers their cleanup.
    """
    spark = rows.sparkSession
    return materialize(
        bind_to_session(rows, clone_session(spark, _SHUFFLE_CLEANUP_SETTINGS)),
        reader=spark,
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    return IterationCheckpoint().save_result(spark, compute)


class IterationCheckpoint:
    """Checkpoint for an iterative computation. Each save deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`. ``rows`` may be derived from the checkpoint being replaced."""
        folder = new_scratch_folder(rows.sparkSession, "iteration")
        return self._replace(folder, _write(rows, folder))

    def save_result(
        self, spark: SparkSession, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Like :meth:`save`, but also delete the scratch tables created by ``compute``."""
        folder = new_scratch_folder(spark, "result")
        with scratch_scope(spark):
            return self._replace(folder, _write(compute(), folder))

    def _replace(self, folder: ManagedFolder, checkpoint_df: DataFrame) -> DataFrame:
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return checkpoint_df


def _write(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(folder.uri)
    return folder.spark.read.schema(rows.schema).parquet(folder.uri)
