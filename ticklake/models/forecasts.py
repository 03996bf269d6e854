"""Next-day volume and volatility forecasts, evaluated with a chronological train/test split.

A single pooled model covers all coins, using features relative to each coin's own history. Coins with
little history therefore benefit from the others' data, and training takes only a few aggregations.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    greatest,
    least,
    lit,
    sqrt,
    weekday,
)

from ticklake.functions.numbers import is_positive, sorted_median
from ticklake.market.quotes import (
    coin_day_window,
    get_daily_closes,
    compute_log_returns,
    previous_day_value,
    sorted_trailing_values,
)
from ticklake.models.linear import LinearModel, fit_ridge
from ticklake.operators.ranking import compute_exact_quantiles
from ticklake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Each model is regularized toward a heuristic prior with roughly the weight of ten typical rows.
VOLUME_RULE = {"to_month_median": 0.5}
VOLUME_RULE_STRENGTH = 1.0
VOLATILITY_RULE = {"fortnight_mean": 0.4, "eight_week_median": 0.5}
VOLATILITY_RULE_STRENGTH = 0.5

MIN_RECENT_MOVES = 5
# A larger absolute daily return is more likely a bad tick than a predictor of next-day volatility.
MAX_MOVE = 0.25
REWEIGHTINGS, RESIDUAL_FLOOR = 4, 1e-3


@dataclass(frozen=True)
class ForecastResult:
    """Test set predictions, the fitted model, and the test errors of the model and a naive baseline."""

    rows: DataFrame
    model: LinearModel
    error: float | None
    baseline_error: float | None


def forecast_volume(facts: DataFrame, first_test_day: date) -> ForecastResult:
    """Forecast each coin's log closing volume and report the RMSE.

    The baseline predicts the previous day's value. The model adjusts it for mean reversion toward
    the coin's typical volume and for weekend effects.
    """
    volumes = get_daily_closes(facts, "volume_24h_usd").filter(
        is_positive("volume_24h_usd")
    )
    actual = col("actual")
    baseline = col("baseline")
    features = {
        "to_week_mean": avg(actual).over(coin_day_window(-7, -1)) - baseline,
        "to_month_median": sorted_median(sorted_trailing_values(actual, 28)) - baseline,
        "is_weekend": (weekday("day") >= 5).cast("double"),
        "was_weekend": (weekday(date_sub("day", 1)) >= 5).cast("double"),
        "constant": lit(1.0),
    }
    log_volumes = volumes.select(
        "coin_id", "day", F.log("volume_24h_usd").alias("actual")
    )
    examples = (
        log_volumes.withColumn("baseline", previous_day_value(actual))
        .withColumns(features)
        .filter(baseline.isNotNull())
    )
    train_df, test_df = _train_test_split(materialize(examples), first_test_day)

    prior = LinearModel(dict.fromkeys(features, 0.0) | VOLUME_RULE)
    model = fit_ridge(train_df, actual - baseline, prior, VOLUME_RULE_STRENGTH)
    forecasts = test_df.select(
        "coin_id",
        "day",
        actual,
        baseline,
        (baseline + model.predict()).alias("forecast"),
    )
    errors = forecasts.agg(
        *[sqrt(avg((actual - pred) ** 2)) for pred in (col("forecast"), baseline)]
    ).first()
    log.info(
        "Volume forecast: RMSE %s on held-out days, against %s for the previous day's volume",
        *errors
    )
    return ForecastResult(forecasts, model, *errors)


def forecast_volatility(facts: DataFrame, first_test_day: date) -> ForecastResult:
    """Forecast each coin's absolute daily log return and report the MAE.

    The baseline is the median absolute return across all coins. The model combines the coin's recent
    absolute returns and minimizes absolute error using iteratively reweighted least squares (IRLS).
    """
    actual = col("actual")
    clipped_return = least(actual, lit(MAX_MOVE))
    fortnight_mean = avg(clipped_return).over(coin_day_window(-14, -1))
    features = {
        "five_day_mean": coalesce(
            avg(clipped_return).over(coin_day_window(-5, -1)), fortnight_mean
        ),
        "fortnight_mean": fortnight_mean,
        "eight_week_mean": avg(clipped_return).over(coin_day_window(-56, -1)),
        "eight_week_median": sorted_median(sorted_trailing_values(actual, 56)),
    }
    abs_returns = compute_log_returns(facts).select(
        "coin_id", "day", F.abs("log_return").alias("actual")
    )
    has_min_history = count(actual).over(coin_day_window(-14, -1)) >= MIN_RECENT_MOVES
    train_df, test_df = _train_test_split(
        materialize(abs_returns.withColumns({**features, "is_ready": has_min_history})),
        first_test_day,
    )

    model = prior = LinearModel(dict.fromkeys(features, 0.0) | VOLATILITY_RULE)
    for _ in range(REWEIGHTINGS):
        sample_weight = 1 / greatest(
            F.abs(actual - model.predict()), lit(RESIDUAL_FLOOR)
        )
        model = fit_ridge(
            train_df.filter("is_ready"),
            actual,
            prior,
            VOLATILITY_RULE_STRENGTH,
            sample_weight,
        )

    forecast = greatest(model.predict(), lit(0.0))
    forecasts = test_df.filter("is_ready").select(
        "coin_id", "day", actual, forecast.alias("forecast")
    )
    baseline = lit(
        compute_exact_quantiles(train_df, [], "actual", median=0.5).first().median
    )
    errors = forecasts.agg(
        *[avg(F.abs(actual - pred)) for pred in (col("forecast"), baseline)]
    ).first()
    log.info(
        "Volatility forecast: MAE %s on held-out days, against %s for the median move",
        *errors
    )
    return ForecastResult(forecasts, model, *errors)


def _train_test_split(
    examples: DataFrame, first_test_day: date
) -> tuple[DataFrame, DataFrame]:
    is_training = col("day") < lit(first_test_day)
    return examples.filter(is_training), examples.filter(~is_training)
