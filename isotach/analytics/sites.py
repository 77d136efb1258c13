"""Wind estimates for candidate sites, which are mostly off-grid and cluster around a few points."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions import geo
from isotach.functions.values import is_present, select_complete_measures
from isotach.functions.wind import wind_speed
from isotach.model import GRID_STEP, POINT_KEY, SPEED_10M, SPEED_100M, U_100M, V_100M
from isotach.operators.keys import salted_join
from isotach.operators.neighbours import CORNER_OFFSETS, value_at_step, explode_offsets

HOURS_PER_YEAR = 8766
_MAX_SPEED_BIN = (
    64  # m/s; higher speeds are clamped to the last bin of the power curve index
)


def snap_to_grid(sites: DataFrame, grid_step: float) -> DataFrame:
    """Snap each site to its nearest grid point. A missing coordinate becomes null."""
    return sites.withColumns(
        {
            axis: F.when(is_present(axis), geo.round_to_grid(axis, grid_step))
            for axis in POINT_KEY
        }
    )


def find_nearest_points(
    sites: DataFrame, facts: DataFrame, k: int = 4, max_metres: int = 50_000
) -> DataFrame:
    """Find each site's ``k`` nearest grid points that have data, within ``max_metres``.

    Points are bucketed into cubes twice as wide as the search radius. A site's search range
    overlaps two cubes per axis, so distances are computed only for points in those eight cubes.
    """
    radius = max_metres + 1
    position = geo.to_cartesian(*POINT_KEY)
    points = (
        facts.select(*POINT_KEY)
        .distinct()
        .withColumns(
            {axis: F.floor(metres / (2 * radius)) for axis, metres in position.items()}
        )
        .withColumnsRenamed({"lat": "point_lat", "lon": "point_lon"})
    )
    probes = sites.filter(is_present(*POINT_KEY) & F.col("lat").between(-90, 90))
    for axis, metres in position.items():
        lower_bucket = F.floor((metres - radius) / (2 * radius))
        probes = probes.withColumn(
            axis, F.explode(F.array(lower_bucket, lower_bucket + 1))
        )
    distance = geo.great_circle_metres("lat", "lon", "point_lat", "point_lon")
    rank_window = Window.partitionBy("site_id").orderBy(
        "distance_m", "point_lat", "point_lon"
    )
    return (
        probes.join(points, list(position))
        .withColumn("distance_m", F.floor(distance + 0.5))
        .filter(F.col("distance_m") <= max_metres)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .select("site_id", "place", "point_lat", "point_lon", "distance_m")
    )


def interpolate_wind(
    sites: DataFrame, facts: DataFrame, grid_step: float = GRID_STEP
) -> DataFrame:
    """Bilinearly interpolate each site's 100-metre wind from the corners of its grid cell.

    A timestamp is included only if every corner with nonzero weight has both wind components.
    Corner values are aggregated once per cell, so the large result is written without a shuffle.
    """

    def linear_weight(axis: str, edge: str, offset: int) -> Column:
        return 1 - F.abs(F.col(axis) - (F.col(edge) + offset * grid_step)) / grid_step

    def interpolate(component: str) -> Column:
        return sum(
            F.expr(f"if({corner} > 0, {corner} * {component}_{corner}, 0)")
            for corner in CORNER_OFFSETS
        )

    cell_key = {
        "south": geo.floor_to_grid("lat", grid_step),
        "west": geo.floor_to_grid("lon", grid_step),
    }
    weights = [
        (
            linear_weight("lat", "south", north) * linear_weight("lon", "west", east)
        ).alias(corner)
        for corner, (north, east) in CORNER_OFFSETS.items()
    ]
    site_cells = sites.filter(is_present(*POINT_KEY)).withColumns(cell_key)
    corner_points = (
        site_cells.select(*cell_key)
        .distinct()
        .select("*", explode_offsets(CORNER_OFFSETS.values(), grid_step))
        .selectExpr(*cell_key, "step_no", "south + north AS lat", "west + east AS lon")
    )
    corner_winds = (
        select_complete_measures(facts, u=U_100M, v=V_100M)
        .join(corner_points, list(POINT_KEY))
        .groupBy("ts", *cell_key)
        .agg(
            *(
                value_at_step(c, step_no).alias(f"{c}_{corner}")
                for c in "uv"
                for step_no, corner in enumerate(CORNER_OFFSETS)
            )
        )
    )
    return (
        salted_join(
            corner_winds,
            site_cells.select("site_id", *cell_key, *weights),
            list(cell_key),
        )
        .select(
            "site_id", "ts", interpolate("u").alias("u"), interpolate("v").alias("v")
        )
        .filter("u IS NOT NULL")
        .withColumn("speed", wind_speed("u", "v"))
    )


def compute_energy_yield(
    sites: DataFrame, curves: DataFrame, facts: DataFrame, grid_step: float = GRID_STEP
) -> DataFrame:
    """Compute each site's mean power, capacity factor and annual energy production.

    Hourly wind speed is extrapolated to hub height using that hour's shear, then looked up on the
    turbine's power curve. Sites that share a grid point, hub height and turbine are computed once.
    """
    config_key = [*POINT_KEY, "hub_height_m", "turbine_id"]
    snapped_sites = snap_to_grid(sites, grid_step)
    site_configs = snapped_sites.filter(
        is_present(*config_key) & (F.col("hub_height_m") > 0)
    ).select(*config_key)
    hourly = (
        select_complete_measures(facts, low=SPEED_10M, high=SPEED_100M)
        .filter("low > 0 AND high > 0")
        .selectExpr("ts", *POINT_KEY, "high", "log10(high / low) AS shear")
    )
    power = F.expr(
        "coalesce(from_kw + if(speed = from_speed, 0, slope * (speed - from_speed)), 0)"
    )
    yields = (
        salted_join(hourly, site_configs.distinct(), POINT_KEY)
        .selectExpr(*config_key, "high * pow(hub_height_m / 100, shear) AS speed")
        .withColumn("bin", _speed_bin("speed"))
        .join(_build_curve_segments(curves), ["turbine_id", "bin"])
        .filter("speed >= from_speed AND (speed < to_speed OR to_speed IS NULL)")
        .groupBy(*config_key)
        .agg(
            F.count("*").alias("samples"),
            F.avg("speed").alias("mean_hub_speed"),
            F.avg(power).alias("mean_power_kw"),
            F.max("rated_kw").alias("rated_kw"),
        )
    )
    return snapped_sites.join(yields, config_key, "left").select(
        "site_id",
        F.coalesce("samples", F.lit(0)).alias("sample_count"),
        "mean_hub_speed",
        "mean_power_kw",
        F.expr("if(rated_kw > 0, mean_power_kw / rated_kw, NULL) AS capacity_factor"),
        (F.col("mean_power_kw") * (HOURS_PER_YEAR / 1000)).alias("annual_mwh"),
    )


def _speed_bin(speed_col: str) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(_MAX_SPEED_BIN), speed_col)).cast("int")


def _build_curve_segments(curves: DataFrame) -> DataFrame:
    """Build linear segments covering all speeds, with one row per 1 m/s bin that each overlaps.

    Segments below and above the curve's range have a null slope, as the turbine is stopped there.
    """
    turbine_window = Window.partitionBy("turbine_id")
    speed_window = turbine_window.orderBy("from_speed")
    breakpoints = curves.filter(is_present("wind_speed", "power_kw")).selectExpr(
        "turbine_id", "wind_speed AS from_speed", "power_kw AS from_kw"
    )
    lower_sentinels = breakpoints.select(
        "turbine_id", F.lit(-math.inf).alias("from_speed")
    ).distinct()
    return (
        breakpoints.unionByName(lower_sentinels, allowMissingColumns=True)
        .withColumns(
            {
                "to_speed": F.lead("from_speed").over(speed_window),
                "to_kw": F.lead("from_kw").over(speed_window),
                "rated_kw": F.max("from_kw").over(turbine_window),
            }
        )
        .withColumn(
            "slope", F.expr("try_divide(to_kw - from_kw, to_speed - from_speed)")
        )
        .withColumn(
            "bin",
            F.explode(F.sequence(_speed_bin("from_speed"), _speed_bin("to_speed"))),
        )
    )
