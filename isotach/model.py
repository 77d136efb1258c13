"""The data model: variables, keys, the load region and the fact table's time ranges."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The published variables. Each name is also a file name in the store and a fact column.
SNOW_DENSITY = "snow_density"  # kg/m³
PRESSURE = "air_pressure_at_mean_sea_level"  # Pa
DEW_POINT = "dew_point_temperature_at_2_metres"  # K
U_10M = "eastward_wind_at_10_metres"  # m/s
U_100M = "eastward_wind_at_100_metres"  # m/s
V_10M = "northward_wind_at_10_metres"  # m/s
V_100M = "northward_wind_at_100_metres"  # m/s
TEMPERATURE = "air_temperature_at_2_metres"  # K

# Measures derived from the wind components at load time.
SPEED_10M = "wind_speed_10m"  # m/s
DIRECTION_10M = "wind_direction_10m"  # degrees
SPEED_100M = "wind_speed_100m"  # m/s
DIRECTION_100M = "wind_direction_100m"  # degrees

WIND_COMPONENTS = (U_100M, U_10M, V_100M, V_10M)
VARIABLES = (*WIND_COMPONENTS, PRESSURE, TEMPERATURE, DEW_POINT, SNOW_DENSITY)
DERIVED_WIND = (SPEED_10M, DIRECTION_10M, SPEED_100M, DIRECTION_100M)
MEASURES = (*VARIABLES, *DERIVED_WIND)

# The minimum and maximum physically possible values, in each measure's unit.
PLAUSIBLE_RANGES = {
    **dict.fromkeys(WIND_COMPONENTS, (-100, 100)),
    PRESSURE: (85_000, 110_000),
    TEMPERATURE: (170, 340),
    DEW_POINT: (170, 340),
    SNOW_DENSITY: (50, 600),
    **dict.fromkeys((SPEED_10M, SPEED_100M), (0, 100)),
    **dict.fromkeys((DIRECTION_10M, DIRECTION_100M), (0, 360)),
}

POINT_KEY = ("lat", "lon")
CELL_KEY = ("time0", *POINT_KEY)
FACT_KEY = ("ts", *POINT_KEY)
FACT_COLUMNS = (*FACT_KEY, *MEASURES)

CELL_SCHEMA = (
    "var_name string, lat double, lon double, time0 timestamp_ntz, reading float"
)
DELIVERY_SCHEMA = f"{CELL_SCHEMA}, loaded_at timestamp_ntz"
FACT_SCHEMA = ", ".join(
    [
        "ts timestamp_ntz",
        "lat double",
        "lon double",
        *(f"{name} float" for name in MEASURES),
    ]
)

GRID_STEP = 0.125  # degrees; jobs can override this default
FREEZING_POINT = 273.15  # K
STRONG_WIND_THRESHOLD = 12.0  # m/s


@dataclass(frozen=True)
class Box:
    """A region in degrees, with inclusive bounds. Null and NaN coordinates never match."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def __post_init__(self) -> None:
        if not (self.lat_min <= self.lat_max and self.lon_min <= self.lon_max):
            raise ValueError(f"{self} has a minimum above its maximum")

    def holds_lat(self) -> Column:
        """Return a predicate that checks whether the ``lat`` column is within the bounds."""
        return F.col("lat").between(float(self.lat_min), float(self.lat_max))

    def holds_lon(self) -> Column:
        """Return a predicate that checks whether the ``lon`` column is within the bounds."""
        return F.col("lon").between(float(self.lon_min), float(self.lon_max))


# The default bounding box for loads.
LOAD_BOX = Box(lat_min=-50.0, lat_max=10.0, lon_min=100.0, lon_max=150.0)


@dataclass(frozen=True)
class StorageRange:
    """A fact table partition covering times from ``start`` (inclusive) to ``end`` (exclusive)."""

    name: str
    start: datetime
    end: datetime

    @classmethod
    def of_years(
        cls, first_year: int, last_year: int, *, seamless: bool = False
    ) -> StorageRange:
        """Create a range covering ``first_year`` through ``last_year``.

        The existing layout ends each range one second before the new year, so that second
        belongs to no range. ``seamless`` closes the gap and is intended for new tables.
        """
        end = datetime(last_year + 1, 1, 1) - timedelta(seconds=0 if seamless else 1)
        return cls(f"{first_year}_{last_year}", datetime(first_year, 1, 1), end)

    def overlaps(self, start: datetime, end: datetime) -> bool:
        """Return whether the interval ``[start, end)`` overlaps this range."""
        return start < self.end and self.start < end


# First and last year of each partition of the fact table.
STORAGE_RANGES = (
    StorageRange.of_years(1949, 1987),
    StorageRange.of_years(1988, 1995),
    StorageRange.of_years(1996, 2003),
    StorageRange.of_years(2004, 2011),
    StorageRange.of_years(2012, 2019),
    StorageRange.of_years(2020, 2029),
)


@dataclass(frozen=True)
class FileMonth:
    """The year and month under which the publisher stores a set of grids."""

    year: int
    month: int

    @classmethod
    def loaded_on(cls, run_date: date) -> FileMonth:
        """Return the month to load: the calendar month before ``run_date``."""
        previous_month_end = run_date.replace(day=1) - timedelta(days=1)
        return cls(previous_month_end.year, previous_month_end.month)

    def __str__(self) -> str:
        return f"{self.year}-{self.month:02}"


def last_day_of_month(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def validate_grid_step(grid_step: float) -> float:
    """Validate and return the step. Point comparisons need its multiples to be exact as doubles."""
    if not (grid_step > 0 and float(grid_step * 1024).is_integer()):
        raise ValueError(
            f"the grid step must be a multiple of 1/1024 degree, not {grid_step}"
        )
    return float(grid_step)
