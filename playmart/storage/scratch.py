"""Intermediate results, kept in the folder that the cluster names in `spark.checkpoint.dir`.

Nothing is kept on an executor alone, so a lost executor costs only the tasks it was running.
"""

import tempfile
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playmart.session import is_single_machine
from playmart.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str | None], str] = {}
_lock = Lock()


def _get_application_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder on shared storage, creating it on first use."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    cache_key = (context.applicationId, configured_dir)
    with _lock:
        if cache_key not in _application_folders:
            shared_dir = configured_dir or context.getCheckpointDir()
            if shared_dir is None:
                if not is_single_machine(spark):
                    raise RuntimeError(
                        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                    )
                shared_dir = f"file:{Path(tempfile.gettempdir()).as_posix()}"
            _application_folders[cache_key] = files.create_temporary_folder(
                spark, shared_dir
            )
            if context.getCheckpointDir() is None:
                context.setCheckpointDir(_application_folders[cache_key])
        return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the fully qualified `output_dir`, defaulting to a new scratch path for trial runs."""
    return files.qualify_path(spark, output_dir or new_scratch_path(spark, "output"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving partitioning and row order. Best for narrow rows that are reread in full."""
    _get_application_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` to a scratch table and read it back, enabling column pruning and accurate size statistics."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IterationCheckpoint:
    """Scratch storage for a table that is replaced on every loop iteration. At most two versions exist at a time."""

    def __init__(self) -> None:
        self._folder: files.UniqueFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and delete the previous checkpoint. `df` may depend on it, but later queries must not."""
        spark = df.sparkSession
        folder = files.UniqueFolder(spark, _get_application_folder(spark))
        df.write.mode("append").parquet(folder.path)
        self.clear()
        self._folder = folder
        return spark.read.schema(df.schema).parquet(folder.path)

    def clear(self) -> None:
        """Delete the latest checkpoint."""
        if self._folder is not None:
            self._folder.remove()
            self._folder = None
