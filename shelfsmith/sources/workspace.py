"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfsmith.sources.files import ProcessTempDir, write_table


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfsmith-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory for a job's outputs."""
    return ProcessTempDir(spark, get_shared_root(spark), label).path


def materialize(rows: DataFrame, label: str, **options: int | str) -> DataFrame:
    """Materialize ``rows`` as a shared Parquet table that is deleted when the application exits.

    Unlike a cache, the table survives executor loss. Unlike an RDD checkpoint, it supports column pruning
    and gives the optimizer accurate size statistics. ``options`` are passed to the Parquet writer.
    """
    temp_dir = ProcessTempDir(
        rows.sparkSession, get_shared_root(rows.sparkSession), label
    )
    stored_df = write_table(rows, temp_dir.path, **options)
    temp_dir.remove_at_exit()
    return stored_df


@contextmanager
def temporarily(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the ``with`` block exits."""
    temp_dir = ProcessTempDir(
        rows.sparkSession, get_shared_root(rows.sparkSession), label
    )
    try:
        yield write_table(rows, temp_dir.path)
    finally:
        temp_dir.remove()


class IterationCheckpointer:
    """Checkpoints each iteration of a loop like ``materialize``, keeping only the latest checkpoint."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._latest: ProcessTempDir | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` and delete the previous checkpoint, whose DataFrame can no longer be read."""
        temp_dir = ProcessTempDir(
            rows.sparkSession, get_shared_root(rows.sparkSession), self._label
        )
        stored_df = write_table(rows, temp_dir.path)
        temp_dir.remove_at_exit()
        if self._latest:
            self._latest.remove()
        self._latest = temp_dir
        return stored_df
