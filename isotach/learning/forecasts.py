"""Hub-height wind estimates and six-hour wind and frost forecasts.

Each model is trained on plausible values before a cutoff and evaluated on rows at or after it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach import model
from isotach.functions.times import HOUR, is_before
from isotach.functions.values import (
    is_plausible,
    select_complete_measures,
    select_measures,
)
from isotach.learning.correction import ResidualRegression
from isotach.model import FACT_KEY, FREEZING_POINT
from isotach.operators.series import between, value_at_time_offset, with_window_columns

TRAINING_CUTOFF = datetime(2015, 1, 1)
LEAD_TIME = 6 * HOUR
_LOOKBACK = 24 * HOUR


def _build_diurnal_features(harmonics: int = 1) -> list[str]:
    """Build SQL expressions for Fourier features of local solar time from ``ts`` and ``lon``."""
    angle = "radians(15 * hour(ts) + minute(ts) / 4 + lon)"
    return [
        f"{func}({n} * {angle})"
        for n in range(1, harmonics + 1)
        for func in ("sin", "cos")
    ]


# Wind shear depends on atmospheric stability (driven by solar heating) and on surface
# roughness (land or sea).
HUB_WIND_MODEL = ResidualRegression(
    target="high",
    baseline=f"low * {10 ** (1 / 7)!r}D",
    features=[
        "low",
        "low * int(snow IS NULL)",
        *_build_diurnal_features(),
        *(f"low * {feature}" for feature in _build_diurnal_features(2)),
    ],
    output="greatest(estimate, 0) AS predicted_speed",
)

_LAG_FEATURES = [
    "now - day_mean",
    "now - hour_ago",
    "now - lead_ago",
    "now - day_before_target",
]

WIND_FORECAST_MODEL = ResidualRegression(
    target="later",
    baseline="now",
    features=[
        "now",
        *_LAG_FEATURES,
        *_build_diurnal_features(),
        *(f"now * {feature}" for feature in _build_diurnal_features()),
    ],
    output="greatest(estimate, 0) AS forecast_speed",
)

# Frost risk is the probability that the forecast plus its error falls below freezing. A logistic
# function with scale factor 1.702 approximates the normal CDF.
FROST_RISK_MODEL = ResidualRegression(
    target="later",
    baseline="now",
    features=[*_LAG_FEATURES, *_build_diurnal_features(2)],
    output=f"1 / (1 + exp(1.702 * (estimate - {FREEZING_POINT}D) / typical_error))"
    " AS frost_probability",
    untrained_error=3.0,
)


def estimate_hub_wind(
    facts: DataFrame, model_path: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate 100 m wind speed from surface data, with the 1/7 power law as a baseline."""
    samples_df = select_measures(
        facts, low=model.SPEED_10M, high=model.SPEED_100M, snow=model.SNOW_DENSITY
    ).filter("low IS NOT NULL AND high IS NOT NULL")
    is_valid = is_plausible("low", model.SPEED_10M) & is_plausible(
        "high", model.SPEED_100M
    )
    train_df = samples_df.filter(is_before("ts", cutoff) & is_valid)
    test_df = samples_df.filter(~is_before("ts", cutoff))
    return HUB_WIND_MODEL.backtest(train_df, test_df, model_path).selectExpr(
        *FACT_KEY,
        "float(high) AS actual_speed",
        "baseline AS baseline_speed",
        "predicted_speed",
    )


def forecast_wind(
    facts: DataFrame, model_path: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the forecast and actual hub-height wind speed six hours after ``ts``."""
    train_df, test_df = _build_train_test_sets(facts, model.SPEED_100M, cutoff)
    return WIND_FORECAST_MODEL.backtest(train_df, test_df, model_path).selectExpr(
        *FACT_KEY,
        "float(now) AS current_speed",
        "float(later) AS actual_speed",
        "forecast_speed",
    )


def forecast_frost(
    facts: DataFrame, model_path: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the frost probability and actual outcome six hours after ``ts``."""
    train_df, test_df = _build_train_test_sets(facts, model.TEMPERATURE, cutoff)
    return FROST_RISK_MODEL.backtest(train_df, test_df, model_path).selectExpr(
        *FACT_KEY, f"later < {FREEZING_POINT}D AS frost", "frost_probability"
    )


def _build_train_test_sets(
    facts: DataFrame, measure: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split a measure's time series into train and test sets at ``cutoff``.

    Each row has the current value (``now``), lag features from the past 24 hours and the target
    six hours ahead (``later``).
    """
    window_columns = {
        "later": value_at_time_offset("now", LEAD_TIME),
        "hour_ago": value_at_time_offset("now", -HOUR),
        "lead_ago": value_at_time_offset("now", -LEAD_TIME),
        "day_before_target": value_at_time_offset("now", LEAD_TIME - _LOOKBACK),
        "day_mean": F.avg("now").over(between(HOUR - _LOOKBACK, timedelta(0))),
    }

    def build_samples(df: DataFrame) -> DataFrame:
        return with_window_columns(
            df, window_columns, before=_LOOKBACK, after=LEAD_TIME
        ).filter("later IS NOT NULL")

    series_df = select_complete_measures(facts, now=measure)
    train_df = series_df.filter(is_before("ts", cutoff) & is_plausible("now", measure))
    test_with_lookback_df = series_df.filter(~is_before("ts", cutoff - _LOOKBACK))
    return build_samples(train_df), build_samples(test_with_lookback_df).filter(
        ~is_before("ts", cutoff)
    )
