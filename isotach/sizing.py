"""Session tuning that scales the task count, rather than the task size, with the input.

Spark sizes tasks by compressed bytes. A grid cell takes one to six bytes in Parquet and about a
hundred in a sort or aggregation, so a default-sized task would need gigabytes of memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from isotach.session import CONCURRENT_WRITERS_CONF
from isotach.workspace import Folder

# Input bytes per task. Tasks grow only if their number would exceed MAX_READ_TASKS, because the
# number of shuffle blocks is quadratic in the task count.
READ_BYTES = 4 * 2**20
MAX_READ_TASKS = 10_000

# A near-constant field, such as snow in summer, compresses a whole month into one small,
# unsplittable row group. Spark adds an open cost per file when sizing tasks, so capping rows per
# file also caps rows per task, regardless of the compression ratio.
MAX_ROWS_PER_FILE = 250_000

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def create_sized_session(
    spark: SparkSession, *inputs: str, widening: bool = False
) -> SparkSession:
    """Create a session with the settings of ``spark`` and small tasks sized for the input paths.

    These options cannot be set per query, and Spark reads them only at execution time. They are
    therefore set on a new session, which has its own temporary views, leaving ``spark`` unchanged.
    Smaller task sizes configured on ``spark`` take precedence.

    Set ``widening`` for jobs that hold many copies of each shuffled row, such as neighbourhood
    operations or chained windows. Their tasks get a quarter as many shuffled rows.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)

    total_bytes = sum(Folder(spark, path).size() for path in inputs)
    read_bytes = max(READ_BYTES, total_bytes // MAX_READ_TASKS)
    shuffle_bytes = read_bytes // 2 if widening else 2 * read_bytes
    byte_limits = {
        "spark.sql.files.maxPartitionBytes": read_bytes,
        "spark.sql.files.openCostInBytes": read_bytes // 4,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffle_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": read_bytes // 4,
        "spark.sql.execution.arrow.maxBytesPerBatch": READ_BYTES,
    }
    as_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    for name, limit in byte_limits.items():
        session.conf.set(name, min(limit, as_bytes(spark.conf.get(name))))

    # Adaptive execution coalesces an aggregation's small partitions but never splits large ones.
    configured = spark.conf.get(
        _INITIAL_PARTITIONS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
    )
    session.conf.set(
        _INITIAL_PARTITIONS_KEY, max(int(configured), 2 * total_bytes // read_bytes)
    )
    for name, value in CONCURRENT_WRITERS_CONF.items():
        session.conf.set(name, spark.conf.get(name, value))
    return session


def get_max_rows_per_file(spark: SparkSession) -> int:
    """Return the row limit per output file, using the session's limit if it is lower."""
    configured = int(spark.conf.get("spark.sql.files.maxRecordsPerFile"))
    return configured if 0 < configured < MAX_ROWS_PER_FILE else MAX_ROWS_PER_FILE
