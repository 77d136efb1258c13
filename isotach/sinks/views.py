"""Temporary SQL views over the facts and the staged variables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.model import VARIABLES


def create_views(facts: DataFrame, staged_df: DataFrame) -> None:
    """Create ``weather_facts``, its alias ``facts``, and ``staging_<variable>`` for each variable.

    A staging view has ``lat``, ``lon``, ``time0`` and the reading in a column named after its
    variable. It is not deduplicated.
    """
    for name in ("weather_facts", "facts"):
        facts.createOrReplaceTempView(name)
    for name in VARIABLES:
        cells = staged_df.filter(F.col("var_name") == name).drop("var_name")
        cells.withColumnRenamed("reading", name).createOrReplaceTempView(
            f"staging_{name}"
        )
