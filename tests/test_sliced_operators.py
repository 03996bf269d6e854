"""Tests comparing the skew-safe operators with native Spark or brute-force equivalents."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lead,
    lit,
    rank,
)

from tests.comparing import assert_rows_equal, assert_matches_table
from ticklake.operators import balancing
from ticklake.operators.balancing import lookup
from ticklake.operators.components import connected_components
from ticklake.operators.dedupe import (
    COPIES_PER_CHUNK,
    first_per,
    last_per,
    except_all_skew_safe,
)
from ticklake.operators.ranking import rank_descending, compute_exact_quantiles
from ticklake.operators.windows import with_preceding_aggregates, with_lag_lead


def ordered_window():
    return Window.partitionBy("key").orderBy("step")


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data with a hot key, several small keys and a null key, plus irregular steps and null values."""
    rng = random.Random(1)
    steps = rng.sample(range(-300, 900), 500)
    keys = ["hot"] * 6 + ["a", "b", None]
    data = [
        (rng.choice(keys), step, rng.choice([None, 0.0, -2.5, 7.0, rng.gauss(0, 1e3)]))
        for step in steps
    ]
    return spark.createDataFrame(
        [*data, ("single", 0, 1.0)], "key string, step long, value double"
    )


@pytest.mark.parametrize("width", [1, 25, 10_000])
def test_preceding_aggregates_match_native_window(rows, width):
    aggregates = {
        "low": (F.min, col("value")),
        "high": (F.max, col("value")),
        "rows": (F.sum, lit(1)),
    }
    preceding_window = ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.withColumns(
        {
            name: agg_fn(value).over(preceding_window)
            for name, (agg_fn, value) in aggregates.items()
        }
    )
    assert_matches_table(
        with_preceding_aggregates(
            rows, ["key"], ["step"], floor(col("step") / width), **aggregates
        ),
        expected_df,
    )


@pytest.mark.parametrize("offsets", [{"a": -1}, {"a": 1}, {"a": -3, "b": -1, "c": 2}])
@pytest.mark.parametrize("width", [4, 25, 10_000])
def test_lag_lead_matches_native_window(rows, width, offsets):
    expected_df = rows.withColumns(
        {
            name: lead("value", offset).over(ordered_window())
            for name, offset in offsets.items()
        }
    )
    assert_matches_table(
        with_lag_lead(
            rows, ["key"], ["step"], floor(col("step") / width), col("value"), **offsets
        ),
        expected_df,
    )


def test_first_and_last_per_key_match_native_window(rows):
    for dedupe_fn, order in ((first_per, asc("step")), (last_per, desc("step"))):
        row_number = F.row_number().over(Window.partitionBy("key").orderBy(order))
        expected_df = (
            rows.withColumn("number", row_number).filter("number = 1").drop("number")
        )
        assert_matches_table(dedupe_fn(rows, ["key"], ["step"]), expected_df)


def test_except_all_skew_safe_returns_multiset_difference(spark):
    def make_duplicates_df(counts):
        counts_df = spark.createDataFrame(
            list(counts.items()), "value double, copies int"
        )
        return counts_df.select(
            "value", explode(array_repeat(lit(0), "copies"))
        ).select("value")

    df = make_duplicates_df(
        {1.0: 2 * COPIES_PER_CHUNK + 8, 2.0: COPIES_PER_CHUNK, None: 3, 4.0: 1}
    )
    diff_df = except_all_skew_safe(
        df, make_duplicates_df({1.0: 1, None: 1, 4.0: 2, 5.0: 1})
    )
    assert_rows_equal(
        diff_df.groupBy("value").count(),
        [(1.0, 2 * COPIES_PER_CHUNK + 7), (2.0, COPIES_PER_CHUNK), (None, 2)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("frequent_keys", [2, balancing.FREQUENT_KEYS])
def test_salted_lookup_matches_native_join(
    spark, rows, monkeypatch, how, frequent_keys
):
    monkeypatch.setattr(balancing, "FREQUENT_KEYS", frequent_keys)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("single", 5), ("unused", 3), (None, 4)],
        "key string, label int",
    )
    assert_matches_table(
        lookup(rows, lookup_df, "key", how, spread_by=["step"], broadcast_limit=0),
        rows.join(lookup_df, "key", how),
    )


def test_lookup_salted_by_key_frequency_matches_native_join(spark, rows):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("single", 5), (None, 4)], "key string, label int"
    )
    joined_df = lookup(
        rows,
        lookup_df,
        "key",
        "left",
        spread_by=["step"],
        broadcast_limit=0,
        rows_per_salt=3,
    )
    assert_matches_table(joined_df, rows.join(lookup_df, "key", "left"))


def test_streaming_lookup_supports_table_above_broadcast_limit(spark, rows, tmp_path):
    lookup_df = spark.createDataFrame([("hot", 1), ("a", 2)], "key string, label int")
    rows.write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/in")
    writer = lookup(
        stream_df, lookup_df, "key", "left", spread_by=["step"], broadcast_limit=0
    ).writeStream
    writer.trigger(availableNow=True).start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/ck"
    ).awaitTermination()
    assert_matches_table(
        spark.read.parquet(f"{tmp_path}/out"), rows.join(lookup_df, "key", "left")
    )


def test_exact_quantiles_match_numpy(rows):
    quantiles = {"least": 0.0, "quarter": 0.25, "median": 0.5, "most": 1.0}
    groups = (
        rows.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(collect_list("value"))
        .collect()
    )
    expected = [
        (key, *np.quantile(values, list(quantiles.values())).tolist())
        for key, values in groups
    ]
    assert_rows_equal(
        compute_exact_quantiles(
            rows.filter("key IS NOT NULL"), ["key"], "value", **quantiles
        ),
        expected,
    )


def test_rank_descending_matches_native_window(rows):
    non_null_df = rows.filter("value IS NOT NULL")
    expected_df = non_null_df.select(
        "value", rank().over(Window.orderBy(desc("value"))).alias("rank")
    ).distinct()
    assert_matches_table(rank_descending(non_null_df, "value", "rank"), expected_df)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(399, node) for node in range(200, 399)],
        (400, 400),
    ]
    edges += [(rng.randrange(401, 600), rng.randrange(401, 600)) for _ in range(130)]
    components = {node: {node} for node in range(600)}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    result_df = connected_components(
        spark.range(600), spark.createDataFrame(edges, "one long, other long")
    )
    assert_rows_equal(
        result_df, [(node, min(component)) for node, component in components.items()]
    )


@pytest.mark.parametrize("limit", [-1, 2**70])
def test_lookup_preserves_columns_of_any_name_and_type(spark, limit):
    schema = "key int, _salt string, _SALTS string, `meta.url` string, `a``b` string, tags map<string,int>"
    df = spark.createDataFrame(
        [(key, "s", "t", "u", "v", {"k": key}) for key in (1, 2)], schema
    )
    unmatched_df = lookup(
        df,
        spark.createDataFrame([(2,)], "key int"),
        "key",
        "anti",
        ["key"],
        broadcast_limit=limit,
    )
    assert unmatched_df.columns == df.columns and unmatched_df.collect() == [
        (1, "s", "t", "u", "v", {"k": 1})
    ]


def test_first_and_last_per_key_support_map_columns(spark):
    data = [(1, 0, {"k": 2}, "r"), (1, 0, {"k": 1}, "r"), (1, 5, None, "r")]
    df = spark.createDataFrame(
        data, "key int, step int, `meta.tags` map<string,int>, _row string"
    )
    assert first_per(df, ["key"], ["step"]).collect() == [data[1]]
    assert last_per(df, ["key"], ["step"]).collect() == [data[2]]
