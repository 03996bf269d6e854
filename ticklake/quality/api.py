"""Data quality reports for the quote API: poll failures, watchlist coverage and ticker collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    transform,
    upper,
    when,
)

from ticklake.functions.clock import HOUR, period_start
from ticklake.functions.keys import normalize_symbol
from ticklake.functions.reuse import evaluate_once
from ticklake.functions.strict_json import parse_json_object_array
from ticklake.operators.balancing import lookup, spread
from ticklake.operators.components import connected_components
from ticklake.operators.ingest import flatten_responses
from ticklake.schemas import NUMBER, TEXT, schema
from ticklake.sources.scratch import materialize

HTTP_OK, HTTP_TOO_MANY_REQUESTS = 200, 429


def summarize_poll_health(responses: DataFrame, bucket_width: int = HOUR) -> DataFrame:
    """Count failed, malformed (not a JSON array), empty and successful polls per time bucket (hourly by default)."""
    is_http_ok = col("http_status").eqNullSafe(HTTP_OK)
    elements = parse_json_object_array(col("body"), schema(id=TEXT))
    polls = spread(responses, "response_id").select(
        period_start("fetched_at", bucket_width).alias("hour_start"),
        "http_status",
        evaluate_once(when(is_http_ok, array_size(elements))).alias("size"),
    )
    element_count = col("size")
    return polls.groupBy("hour_start").agg(
        count(lit(1)).alias("responses"),
        count_if(~is_http_ok).alias("failed"),
        count_if(is_http_ok & element_count.isNull()).alias("malformed"),
        count_if(element_count == 0).alias("empty"),
        count_if(element_count > 0).alias("ok"),
        count_if(col("http_status") == HTTP_TOO_MANY_REQUESTS).alias("rate_limited"),
        coalesce(F.sum(element_count), lit(0)).alias("elements"),
    )


def compute_watchlist_coverage(watchlist: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the responses in which each watchlist id was requested, returned, and returned with a positive price.

    Requested and returned ids are matched within each response row, so only per-id counts are shuffled.
    """
    coins = parse_json_object_array(col("body"), schema(id=TEXT, current_price=NUMBER))
    parsed_responses = spread(responses, "response_id").withColumn(
        "coins", evaluate_once(coalesce(coins, array()))
    )

    def tag_requested_ids(outcome_name: str, ids: Column) -> Column:
        matched_ids = array_intersect("requested_ids", ids)
        return transform(
            matched_ids,
            lambda api_id: struct(
                api_id.alias("api_id"), lit(outcome_name).alias("outcome")
            ),
        )

    outcomes = concat(
        tag_requested_ids("requested", col("requested_ids")),
        tag_requested_ids("answered", col("coins.id")),
        tag_requested_ids(
            "priced", F.filter("coins", lambda coin: coin.current_price > 0)["id"]
        ),
    )
    outcome_names = ("requested", "answered", "priced")
    outcome_counts = (
        parsed_responses.select("fetched_at", inline(outcomes))
        .groupBy("api_id")
        .agg(
            *[count_if(col("outcome") == name).alias(name) for name in outcome_names],
            F.max(when(col("outcome") == "answered", col("fetched_at"))).alias(
                "last_answered_at"
            ),
        )
    )
    watchlist_ids = (
        watchlist.select("api_id").filter(col("api_id").isNotNull()).distinct()
    )
    return watchlist_ids.join(outcome_counts, "api_id", "left").fillna(
        0, list(outcome_names)
    )


def summarize_ticker_usage(responses: DataFrame) -> DataFrame:
    """Return the entry count and first and last seen times per API id and ticker, normalized as in gold."""
    entries = flatten_responses(responses).filter(
        col("api_id").isNotNull() & col("symbol").isNotNull()
    )
    return entries.groupBy(
        normalize_symbol(upper("symbol")).alias("ticker"), "api_id"
    ).agg(
        count(lit(1)).alias("entries"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def find_ticker_collisions(responses: DataFrame) -> DataFrame:
    """Find distinct coins that are merged in gold because their tickers normalize to the same symbol."""
    usage = materialize(summarize_ticker_usage(responses))
    shared_tickers = (
        usage.groupBy("ticker")
        .agg(count(lit(1)).alias("coins_on_ticker"))
        .filter(col("coins_on_ticker") > 1)
    )
    return lookup(usage, shared_tickers, "ticker", "inner", spread_by=["api_id"])


def find_connected_api_ids(responses: DataFrame) -> DataFrame:
    """Find connected components of API ids linked by shared tickers, which mix their histories in gold.

    Each id is linked only to the minimum id for its ticker, so a widely shared ticker produces few edges.
    """
    usage = materialize(summarize_ticker_usage(responses).select("ticker", "api_id"))
    min_id_per_ticker = usage.groupBy("ticker").agg(F.min("api_id").alias("owner"))
    edges = lookup(
        usage, min_id_per_ticker, "ticker", "inner", spread_by=["api_id"]
    ).select("api_id", "owner")
    ticker_counts = min_id_per_ticker.groupBy(col("owner").alias("api_id")).agg(
        count(lit(1)).alias("tickers")
    )
    vertices = (
        usage.select("api_id")
        .distinct()
        .join(ticker_counts, "api_id", "left")
        .fillna({"tickers": 0})
    )
    components = connected_components(vertices, edges)
    component_sizes = components.groupBy("group_id").agg(
        count(lit(1)).alias("group_coins"), F.sum("tickers").alias("group_tickers")
    )
    return lookup(
        components.drop("tickers"),
        component_sizes,
        "group_id",
        "inner",
        spread_by=["api_id"],
    )
