"""Predict the probability that a coin closes higher the next day, with a walk-forward backtest."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    exp,
    lit,
    log,
    try_divide,
)

from ticklake.functions.clock import week_start
from ticklake.functions.numbers import clamp
from ticklake.market.quotes import coin_day_window, get_daily_closes, previous_day_value
from ticklake.models.linear import LinearModel, fit
from ticklake.sources.scratch import materialize

FEATURES = (
    "last_move",
    "week_trend",
    "above_week_mean",
    "recent_up_share",
    "market_move",
)
FEATURE_CLIP_LIMIT = 3.0
MIN_TRAINING_WEEKS, MIN_ROWS_PER_OUTCOME = 3, 25
# Prices are close to a random walk, so regularize with a prior equivalent to this many uninformative examples.
PRIOR_ROWS = 200
# Coins are highly correlated, so the effective sample size per day is small regardless of the number of coins.
EFFECTIVE_SAMPLES_PER_DAY = 10
PARALLEL_FITS = 4


@dataclass(frozen=True)
class Fold:
    """A test week, with the start date, effective sample size and positive rate of its training data."""

    monday: date
    known_since: date
    independent_rows: int
    base_rate: float


def forecast_direction(
    facts: DataFrame, training_weeks: int | None = None
) -> DataFrame:
    """Return, for each daily close, the probability that the next day closes higher and the actual outcome.

    A logistic regression is retrained for each week on labels known before that Monday, which avoids
    look-ahead bias. ``base_rate`` is the fraction of those labels that are positive. ``went_up`` is
    null when the next day has no close, as on the last day; these rows are the live forecasts.
    Weeks with insufficient training history are omitted.

    The training window is expanding by default. Set ``training_weeks`` to use a rolling window, which
    makes a long history cheaper to backtest and excludes old market regimes.
    """
    spark = facts.sparkSession
    examples = materialize(build_examples(facts))
    folds = build_folds(examples, training_weeks)
    # Each fit is a sequence of small jobs, so running several concurrently improves cluster utilization.
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        models = list(
            pool.map(
                inheritable_thread_target(spark)(
                    lambda fold: _fit_fold(examples, fold)
                ),
                folds,
            )
        )

    # One row per week, which is safe to broadcast.
    models_df = spark.createDataFrame(
        [
            (fold.monday, fold.base_rate, [*model.weights.values()])
            for fold, model in zip(folds, models)
        ],
        "trained_before date, base_rate double, weights array<double>",
    )
    log_odds = sum(
        col(name) * col("weights")[index] for index, name in enumerate(FEATURES)
    )
    return examples.join(
        broadcast(models_df), week_start("day") == col("trained_before")
    ).select(
        "coin_id",
        "day",
        (1 / (1 + exp(-log_odds))).alias("probability_up"),
        "base_rate",
        "went_up",
        "trained_before",
    )


def backtest(forecasts: DataFrame) -> DataFrame:
    """Score ``forecast_direction`` output against the base rate, per week and overall (the row with a null week)."""
    label = col("went_up").cast("double")
    probability = col("probability_up")
    return (
        forecasts.filter(col("went_up").isNotNull())
        .rollup("trained_before")
        .agg(
            count(lit(1)).alias("forecasts"),
            avg(((probability > 0.5) == col("went_up")).cast("double")).alias(
                "hit_rate"
            ),
            avg((probability - label) ** 2).alias("brier"),
            avg((col("base_rate") - label) ** 2).alias("base_rate_brier"),
        )
    )


def evaluate_holdout(
    facts: DataFrame, holdout_facts: DataFrame, training_weeks: int | None = None
) -> DataFrame:
    """Run ``backtest`` on the weeks of ``holdout_facts`` that start after the last close in ``facts``.

    A backtest on ``facts`` is optimistic if it was used for tuning. The holdout weeks are free of that bias.
    """
    last_day = get_daily_closes(facts).agg(F.max("day")).first()[0] or date.min
    forecasts = forecast_direction(facts.unionByName(holdout_facts), training_weeks)
    return backtest(forecasts.filter(col("trained_before") > lit(last_day)))


def build_folds(examples: DataFrame, training_weeks: int | None) -> list[Fold]:
    """Build a fold for each week with enough labeled history. Only one row per week is collected to the driver."""
    weekly_label_counts = examples.groupBy(
        week_start(date_add("day", 1)).alias("monday")
    ).agg(count_if("went_up").alias("rises"), count("went_up").alias("outcomes"))
    weeks = weekly_label_counts.collect()
    folds = []
    for monday in sorted(week.monday for week in weeks):
        train_start = (
            date.min
            if training_weeks is None
            else monday - timedelta(weeks=training_weeks)
        )
        history = [
            week
            for week in weeks
            if week.outcomes and train_start <= week.monday < monday
        ]
        num_positive = sum(week.rises for week in history)
        num_labeled = sum(week.outcomes for week in history)
        if (
            len(history) >= MIN_TRAINING_WEEKS
            and min(num_positive, num_labeled - num_positive) >= MIN_ROWS_PER_OUTCOME
        ):
            effective_size = min(
                num_labeled, len(history) * 7 * EFFECTIVE_SAMPLES_PER_DAY
            )
            folds.append(
                Fold(
                    monday,
                    min(week.monday for week in history),
                    effective_size,
                    num_positive / num_labeled,
                )
            )
    return folds


def _fit_fold(examples: DataFrame, fold: Fold) -> LinearModel:
    """Fit on examples whose label was known before the fold's Monday. Labels become available one day later."""
    label_date = date_add("day", 1)
    in_train_window = (label_date >= lit(fold.known_since)) & (
        label_date < lit(fold.monday)
    )
    train_df = examples.filter(in_train_window & col("went_up").isNotNull())
    # An intercept would not be regularized and would only extrapolate the recent market trend.
    estimator = LogisticRegression(
        regParam=PRIOR_ROWS / 4 / fold.independent_rows, fitIntercept=False
    )
    return fit(
        estimator, train_df.withColumn("label", col("went_up").cast("double")), FEATURES
    )


def build_examples(facts: DataFrame) -> DataFrame:
    """Build point-in-time features and a label per daily close, scaling returns by the coin's mean absolute return."""
    log_close = log("close")
    log_return = col("move")
    week_window = coin_day_window(-6, 0)
    month_window = coin_day_window(-27, 0)
    mean_abs_return = avg(F.abs(log_return)).over(month_window)

    def scale_and_clip(value: Column) -> Column:
        return clamp(
            coalesce(try_divide(value, mean_abs_return), lit(0.0)), FEATURE_CLIP_LIMIT
        )

    coin_features = (
        get_daily_closes(facts)
        .withColumn("move", log_close - previous_day_value(log_close))
        .select(
            "coin_id",
            "day",
            scale_and_clip(log_return).alias("last_move"),
            scale_and_clip(avg(log_return).over(week_window)).alias("week_trend"),
            scale_and_clip(log_close - avg(log_close).over(week_window)).alias(
                "above_week_mean"
            ),
            coalesce(
                avg((log_return > 0).cast("double")).over(month_window) - 0.5, lit(0.0)
            ).alias("recent_up_share"),
            (F.max("close").over(coin_day_window(1, 1)) > col("close")).alias(
                "went_up"
            ),
        )
    )
    market_features = coin_features.groupBy("day").agg(
        avg("last_move").alias("market_move")
    )
    return coin_features.join(broadcast(market_features), "day")
