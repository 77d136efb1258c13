"""Storage, caching and session utilities for intermediate job data.

Lineage is truncated only by writing to shared storage, and cached DataFrames retain their
lineage, so jobs can recover from the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000

# By default, Spark keeps the shuffle files of a completed write until they are garbage-collected.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(raw_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def resolved(self) -> str:
        """Return the path with mount points and symlinks resolved. The directory must exist."""
        return self._files.resolvePath(self._hadoop_path(self.path)).toString()

    def holds(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._hadoop_path(self / name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        matches = self._files.globStatus(self._hadoop_path(self / pattern)) or []
        return sorted(
            match.getPath().toString()[len(self.path) + 1 :] for match in matches
        )

    def size(self) -> int:
        """Return the total size in bytes of files at or under this path, or 0 if there are none."""
        matches = self._files.globStatus(self._hadoop_path(self.path)) or []
        return sum(
            self._files.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def make(self, name: str) -> None:
        """Create a subdirectory and any missing parents."""
        self._files.mkdirs(self._hadoop_path(self / name))

    def make_temporary(self, label: str) -> tuple[str, Callable[[], object]]:
        """Create a temporary subdirectory that is deleted when the application exits.

        Returns its path and a cleanup function that deletes it earlier.
        """
        name = f"isotach-{label}-{uuid.uuid4().hex}"
        if self.holds(name):
            raise FileExistsError(self / name)
        self.make(name)
        temp_path = self._hadoop_path(self / name)
        self._files.deleteOnExit(temp_path)
        return self / name, lambda: self._files.delete(temp_path, True)

    def put_once(self, name: str, text: str) -> bool:
        """Atomically store ``text`` under ``name`` if absent; return whether the stored text matches.

        The text is staged in its own directory because a rename never replaces a non-empty one.
        """
        staging_dir = f"{name}.{uuid.uuid4().hex}"
        with closing(
            self._files.create(self._hadoop_path(self / f"{staging_dir}/text"))
        ) as stream:
            stream.write(text.encode())
        self._files.rename(
            self._hadoop_path(self / staging_dir), self._hadoop_path(self / name)
        )
        return self.get(name) == text

    def get(self, name: str) -> str:
        """Read the text stored under ``name`` by :meth:`put_once`."""
        with closing(
            self._files.open(self._hadoop_path(self / f"{name}/text"))
        ) as stream:
            return stream.readAllBytes().decode()

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory within this directory."""
        source, target = self / name, self / new_name
        if not self._files.rename(self._hadoop_path(source), self._hadoop_path(target)):
            raise OSError(f"could not move {source} to {target}")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="isotach-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_folder(spark)).make_temporary(label)[0]


def create_parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a Parquet writer that skips dictionary encoding for floats, which rarely repeat."""
    float_cols = (name for name, dtype in rows.dtypes if dtype == "float")
    options = {f"parquet.enable.dictionary#{name}": False for name in float_cols}
    return rows.write.format("parquet").options(**options)


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame materialized in shared storage, or derived from one, with its maximum row count.

    Call ``free`` to delete the underlying scratch table once nothing will read it again.
    """

    rows: DataFrame
    count: int
    free: Callable[[], object] = lambda: None

    def for_lookup(self, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
        """Return the rows for a join, broadcast if ``count <= max_rows``. Assumes narrow rows."""
        return F.broadcast(self.rows) if self.count <= max_rows else self.rows


def materialize(
    rows: DataFrame, label: str, compression: str = "snappy"
) -> MaterializedFrame:
    """Write ``rows`` to a scratch table to compute them once and truncate their lineage."""
    spark = rows.sparkSession
    path, cleanup = Folder(spark, get_checkpoint_folder(spark)).make_temporary(label)
    observation = Observation()
    writer = create_parquet_writer(
        rows.observe(observation, F.count("*").alias("rows"))
    )
    writer.option("compression", compression).option(
        "parquet.compression.codec.zstd.level", 1
    )
    writer.mode("append").save(path)
    return MaterializedFrame(
        spark.read.schema(rows.schema).parquet(path), observation.get["rows"], cleanup
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block and unpersist them on exit."""
    # Without this setting, AQE cannot coalesce small or empty shuffle partitions in a cached plan.
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with session_settings(rows.sparkSession, aqe_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session tuning settings that Spark cannot set per query.

    Each context restores only the settings it changed, so overlapping contexts leak no overrides.
    """
    original_settings = {key: spark.conf.get(key) for key in settings}
    changed_keys = [key for key in settings if settings[key] != original_settings[key]]
    try:
        for key in changed_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original_settings[key])


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so a small one does not leave the cluster idle.

    Returns results in input order. All actions finish before any exception is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
