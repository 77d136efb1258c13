"""Find each point's missing hours in the fact table so they can be backfilled.

Epoch hours are packed into bitmaps, 64 per ``word``, before any shuffle.
Only the hours at the boundaries of a consecutive run are unpacked again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.times import epoch_hour, from_epoch_hour, is_whole_hour
from isotach.model import POINT_KEY
from isotach.workspace import materialize


def find_hour_gaps(facts: DataFrame) -> DataFrame:
    """Find gaps in each point's hourly series and count the gap hours loaded at other points.

    The count is the difference between two positions in the sequence of all loaded hours,
    so a multi-year gap costs no more to process than a one-hour gap.
    """
    packed_hours = (
        facts.filter(is_whole_hour("ts"))
        .withColumn("hour", epoch_hour("ts"))
        .groupBy(*POINT_KEY, F.expr("hour >> 6 AS word"))
        .agg(F.expr("bit_or(1L << int(hour & 63)) AS held"))
    )
    point_bitmaps = materialize(packed_hours, "hours").rows
    run_boundaries = (
        point_bitmaps.join(_build_global_hour_bitmap(point_bitmaps), "word")
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter("bit_get(held & ~((held << 1) & (held >>> 1)), bit) = 1")
        .selectExpr(
            *POINT_KEY,
            "64 * word + bit AS hour",
            "bit_get(held << 1, bit) = 0 AS starts_stretch",
            "loaded_before + bit_count(loaded & ~(-1L << bit)) AS position",
        )
    )
    # Each point has at most one boundary per hour, so the time range limits the partition size.
    point_window = Window.partitionBy(*POINT_KEY).orderBy("hour")
    hour, position = F.col("hour"), F.col("position")
    return (
        run_boundaries.withColumns(
            {
                "hours_absent": hour - F.lag(hour).over(point_window) - 1,
                "hours_held_elsewhere": position
                - F.lag(position).over(point_window)
                - 1,
            }
        )
        .filter("starts_stretch AND hours_absent > 0")
        .select(
            *POINT_KEY,
            from_epoch_hour(hour - F.col("hours_absent")).alias("gap_start"),
            from_epoch_hour(hour - 1).alias("gap_end"),
            "hours_absent",
            "hours_held_elsewhere",
        )
    )


def _build_global_hour_bitmap(point_bitmaps: DataFrame) -> DataFrame:
    """Return each word's bitmap of hours ``loaded`` at any point, and the count in earlier words.

    The running total is computed within buckets of about two years (``era``), then offset by the
    total of all earlier buckets.
    """
    global_bitmap = (
        point_bitmaps.groupBy("word")
        .agg(F.bit_or("held").alias("loaded"))
        .selectExpr("*", "word >> 8 AS era", "bit_count(loaded) AS hours")
    )
    bucket_offsets = (
        global_bitmap.groupBy("era")
        .agg(F.sum("hours").alias("hours"))
        .agg(F.collect_list(F.struct("era", "hours")).alias("eras"))
        .withColumn("era", F.explode("eras.era"))
        .selectExpr(
            "era",
            "aggregate(eras, 0L, (n, e) -> n + if(e.era < era, e.hours, 0)) earlier",
        )
    )
    offset_in_bucket = F.sum("hours").over(
        Window.partitionBy("era").orderBy("word")
    ) - F.col("hours")
    return global_bitmap.join(bucket_offsets, "era").select(
        "word", "loaded", (F.col("earlier") + offset_in_bucket).alias("loaded_before")
    )
