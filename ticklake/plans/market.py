"""Market reports built on the gold fact table."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.market import as_of, bars, comovement, daily, overview, paths, smoothing
from ticklake.sources.tables import COINS, FACTS, read_table

# Default base coin for cross rates and default benchmark for beta.
MAIN_COIN = "QVX"


def market_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest quote with its name, 24-hour change and market-cap rank."""
    return overview.build_market_board(
        read_table(spark, data_dir, FACTS), read_table(spark, data_dir, COINS)
    )


def candles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly open, high, low and close per coin."""
    return bars.build_candles(read_table(spark, data_dir, FACTS))


def price_grid_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each coin's last price to an hourly grid, forward-filling for less than a day."""
    return bars.resample_prices(read_table(spark, data_dir, FACTS))


def twap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily time-weighted average price (TWAP)."""
    return bars.compute_daily_twap(read_table(spark, data_dir, FACTS))


def approx_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's approximate weekly median price and the percentile band covering 90% of quotes."""
    return bars.compute_weekly_price_bands(read_table(spark, data_dir, FACTS))


def trailing_24h_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote with its coin's trailing 24-hour high and low."""
    return paths.compute_trailing_range(read_table(spark, data_dir, FACTS))


def price_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote with its exponential moving average (EMA), using a 24-hour half-life."""
    return smoothing.compute_price_ema(read_table(spark, data_dir, FACTS))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown and when it recovered."""
    return paths.compute_max_drawdown(read_table(spark, data_dir, FACTS))


def supply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect mints and burns from changes in circulating supply."""
    return paths.find_supply_changes(read_table(spark, data_dir, FACTS))


def cross_rates(spark: SparkSession, data_dir: str, base: str = MAIN_COIN) -> DataFrame:
    """Return every quote priced in the ``base`` coin."""
    return as_of.compute_cross_rates(read_table(spark, data_dir, FACTS), base)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily close and day-over-day return."""
    return daily.compute_daily_returns(read_table(spark, data_dir, FACTS))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day and 30-day moving averages of each coin's closing price."""
    return daily.compute_moving_averages(read_table(spark, data_dir, FACTS))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's annualised volatility over the trailing 14 days."""
    return daily.compute_rolling_volatility(read_table(spark, data_dir, FACTS))


def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a coin trades at least three times its baseline volume."""
    return daily.find_volume_surges(read_table(spark, data_dir, FACTS))


def benchmark_beta(
    spark: SparkSession, data_dir: str, benchmark: str = MAIN_COIN
) -> DataFrame:
    """Compute each coin's beta against the ``benchmark`` coin."""
    return daily.benchmark_beta(read_table(spark, data_dir, FACTS), benchmark)


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and losers."""
    return overview.get_top_movers(
        read_table(spark, data_dir, FACTS), read_table(spark, data_dir, COINS)
    )


def market_dominance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily share of total market cap and its rank."""
    return overview.compute_dominance(read_table(spark, data_dir, FACTS))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked daily index, weighted by the previous day's market caps."""
    return overview.compute_market_index(read_table(spark, data_dir, FACTS))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market-cap weights, capped at 20% per coin."""
    return overview.compute_capped_weights(read_table(spark, data_dir, FACTS))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trading activity by week and market-cap tier, with subtotals."""
    return overview.build_weekly_rollup(read_table(spark, data_dir, FACTS))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's three most correlated peers by daily returns."""
    return comovement.correlated_peers(read_table(spark, data_dir, FACTS))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of coins connected by strongly correlated returns."""
    return comovement.comovement_groups(read_table(spark, data_dir, FACTS))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's loading on the dominant common factor of daily returns."""
    return comovement.compute_market_factor(read_table(spark, data_dir, FACTS))
