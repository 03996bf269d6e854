"""Generate a small export of edge cases. All data, including the deliberately corrupted JSON, is synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests import rows
from tests.rows import at, format_source_timestamp
from ticklake.sources import tables

NAN, INF = math.nan, math.inf
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2026-04-31T10:15:00.000Z",
    "2026-04-26T24:00:00Z",
    "2026-04-25 10:00:00",
    "2026-04-25T10:00:00.5Z",
]
RAW_SYMBOLS = ["QVX"] * 6 + [
    "qvx",
    " QVX ",
    "q-vx",
    "QVXß",
    "0042",
    "",
    "--",
    "a/b:c%",
    "∞é",
    "x" * 300,
    "NEW",
    "unknown",
    None,
]


def write(output_dir: Path) -> str:
    rng = random.Random(7)
    facts = _generate_facts(rng)
    coins = [
        rows.make_coin(symbol, f"{symbol} coin")
        for symbol in ("QVX", "", "0042", "PEG", "W1", "W2", "GONE")
    ]
    return write_tables(
        output_dir,
        {
            tables.FACTS: facts,
            tables.COINS: [*coins, rows.make_coin("OLD", coin_id="old-id")],
            tables.SILVER_TICKS: _generate_silver_rows(rng, facts),
            tables.BRONZE_TICKS: _generate_bronze_rows(rng),
            tables.MESSAGES: _generate_messages(rng),
            tables.RESPONSES: _generate_responses(rng),
            tables.WATCHED: [
                {"api_id": api_id}
                for api_id in (
                    "c0",
                    "c1",
                    "c1",
                    "C2",
                    "c3 ",
                    "c4",
                    "c5",
                    "7",
                    "",
                    "never",
                    None,
                )
            ],
        },
    )


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, schema in tables.EXPORT_SCHEMAS.items():
        pq.write_table(
            rows.make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_facts(rng: random.Random) -> list[dict]:
    facts = []

    def add_fact(coin: str, event_time: datetime, price: float, **overrides) -> None:
        facts.append(
            rows.make_fact(
                coin, format_source_timestamp(event_time), price, **overrides
            )
        )
        if event_time.microsecond == 0 and rng.random() < 0.1:
            facts.append(
                rows.make_fact(
                    coin,
                    format_source_timestamp(event_time, whole=True),
                    rng.choice([price, price * 1.01]),
                    **overrides,
                )
            )

    # A high-frequency coin on a coarse grid of times and prices, to produce many ties and exact 24-hour intervals.
    for _ in range(1500):
        event_time = at(
            days=-rng.randrange(5),
            minutes=10 * rng.randrange(144),
            milliseconds=rng.choice([0, 0, 1, -1]),
        )
        price = rng.choice([100.0, 101.0, 102.0, 104.0, 108.0] * 8 + [10.0, 900.0])
        add_fact(
            "QVX",
            event_time,
            price,
            circulating_supply=rng.choice([1e7] * 20 + [1.2e7, None, 0.0]),
        )

    market_returns = [rng.gauss(0, 0.03) for _ in range(60)]
    noise_by_coin = {
        "QVX": 0.0,
        "W1": 0.005,
        "W2": 0.01,
        "W3": 0.02,
        "": 0.025,
        "0042": 0.1,
        "W6": 0.1,
        "Ω": 0.02,
    }
    for coin, noise in noise_by_coin.items():
        log_price = math.log(100)
        for day, market_return in enumerate(market_returns):
            log_price += market_return + rng.gauss(0, noise)
            market_cap = rng.choice(
                [math.exp(log_price) * 1e7] * 4
                + [1e9, 1e9, 1e7, 5e18, 2.0, None, NAN, INF, -1.0]
            )
            volume = rng.choice([1e5 * rng.random()] * 8 + [1e6, 0.0, None, NAN, INF])
            if rng.random() < 0.92:
                event_time = at(days=day - 65, hours=rng.choice([0, 5, 5, 23]))
                for coin_id in [coin, "TWIN"] if coin == "W1" else [coin]:
                    facts.append(
                        rows.make_fact(
                            coin_id,
                            format_source_timestamp(event_time),
                            math.exp(log_price),
                            market_cap_usd=market_cap,
                            volume_24h_usd=volume,
                        )
                    )
    for day in range(60):
        facts.append(
            rows.make_fact(
                "PEG", format_source_timestamp(at(days=day - 65, hours=4)), 0.1
            )
        )
        # Doubles daily, then varies randomly after the other series end: returns are constant only on overlapping days.
        price = 2.0**day if day < 36 else 2.0**36 * (1 + rng.random())
        facts.append(
            rows.make_fact(
                "LATE", format_source_timestamp(at(days=day - 35, hours=4)), price
            )
        )
    for year, price in [
        (1969, 5.0),
        (1970, 1e-9),
        (2019, 1e12),
        (2020, 3.0),
        (2025, 2.0),
    ]:
        for days in (0, 1, 63, 64, 65, 130):
            add_fact(
                "OLD",
                datetime(year, 12, 31, 23, 59, 59, tzinfo=UTC)
                + timedelta(days=days)
                - timedelta(days=200),
                price * (days + 1),
            )
    add_fact("ONCE", at(days=-3), 7.0)
    facts += [rows.make_fact("W1", timestamp) for timestamp in INVALID_TIMESTAMPS]
    facts += [
        rows.make_fact("W2", format_source_timestamp(at(days=-2, hours=hour)), price)
        for hour, price in enumerate([NAN, INF, 0.0, -1.0])
    ]
    # Facts whose fact_id is derived from a different timestamp.
    facts.append(
        rows.make_fact(
            "W3", None, fact_id=rows.make_fact_id("W3", "2026-04-25T01:00:00Z")
        )
    )
    facts.append(
        rows.make_fact(
            "W3",
            "2026-04-25T02:00:00Z",
            fact_id=rows.make_fact_id("W3", "2026-04-20T02:00:00Z"),
        )
    )
    return list({fact["fact_id"]: fact for fact in facts}.values())


def _generate_silver_rows(rng: random.Random, facts: list[dict]) -> list[dict]:
    existing_facts = [
        fact for fact in rng.sample(facts, 150) if fact["coin_id"].isascii()
    ]
    quotes = [
        (fact["coin_id"], fact["timestamp"], fact["price"]) for fact in existing_facts
    ]
    quotes += [
        ("W3", "2026-04-25T01:00:00Z", 1.0),
        ("W3", "2026-04-20T02:00:00Z", 2.0),
        ("W1", "2026-04-26T24:00:00Z", NAN),
    ]
    for _ in range(150):
        event_time = at(minutes=20 * rng.randrange(-50, 200))
        timestamp = rng.choice(
            [format_source_timestamp(event_time)] * 8
            + [
                format_source_timestamp(event_time, whole=True),
                rng.choice(INVALID_TIMESTAMPS),
            ]
        )
        quotes.append(
            (
                rng.choice(["QVX", "QVX", "QVX", "NEW", "", "0042", "007"]),
                timestamp,
                5.0,
            )
        )
    silver_rows = []
    for i in range(900):
        symbol, timestamp, price = quotes[i] if i < len(quotes) else rng.choice(quotes)
        row = rows.cleaned(
            i * 997,
            symbol,
            rng.choice([price] * 6 + [6.0, NAN]),
            timestamp,
            ingest_ts=at(minutes=rng.randrange(300)),
            coin_name=rng.choice(["Alpha"] * 5 + ["alpha", "Beta ", ""]),
            market_cap_usd=rng.choice([price * 1e7] * 8 + [None]),
            volume_24h_usd=1e5,
            circulating_supply=1e7,
        )
        silver_rows += [row] * rng.choice([1, 1, 1, 2])
        if rng.random() < 0.2:
            silver_rows.append(
                row
                | {
                    "processed_at": rng.choice(
                        ["2026-04-28T00:00:00Z", "2026-04-27T09:00:00.000001Z"]
                    )
                }
            )
    return silver_rows


def _generate_tick_fields(rng: random.Random, arrival_time: datetime) -> dict:
    event_time = arrival_time.replace(microsecond=0) - timedelta(
        seconds=rng.choice([0, 0, 60, 300, 600, 601, -60, 86400 * 40])
    )
    return {
        "name": rng.choice(["Alpha"] * 8 + ["", 'Q"é\n', None]),
        "symbol": rng.choice(RAW_SYMBOLS),
        "price": rng.choice([100.0] * 4 + [104.0, 105.0, 111, 1e-7, 0.0, -1.0, None]),
        "market_cap": rng.choice([2.2e12 + 1, None]),
        "timestamp": rng.choice(
            [format_source_timestamp(event_time)] * 8
            + [
                format_source_timestamp(event_time, whole=True),
                rng.choice(INVALID_TIMESTAMPS),
            ]
        ),
    }


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    ticks = []
    for ingest_seq in range(1200):
        arrival_time = at(
            hours=20,
            minutes=rng.randrange(500),
            microseconds=rng.choice([0, 0, 0, 1, 999_999]),
        )
        row = rows.tick(ingest_seq, ingest_ts=arrival_time) | _generate_tick_fields(
            rng, arrival_time
        )
        row["price"] = rng.choice([row["price"]] * 20 + [NAN, INF])
        ticks += [row] * rng.choice([1, 1, 1, 3])
    return [*ticks, {"ingest_seq": 2**40, "ingest_ts": at(days=3)}]


def _generate_messages(rng: random.Random) -> list[dict]:
    corrupt_payloads = [
        None,
        b"",
        b"{x",
        b"[]",
        b"17",
        b"null",
        b'"text"',
        b"\xff\xfe",
        b'{"name": "\xff"}',
        b'{"price": 1} {',
        b"{}",
    ]
    schema_drift_fields = [{}] * 6 + [
        {"price": "1.5"},
        {"symbol": 42},
        {"venue": "a", "is_stale": True},
        {"venue": 1, "is_stale": "true"},
    ]
    schema_drift_fields += [{"Price": [1], "trace": {"price": 1}}, {"volume": True}]
    messages = []
    for partition, offset in [(0, 0), (1, 99_950), (7, 2**32 - 20)]:
        for _ in range(250):
            offset += rng.choice([1] * 20 + [2, 300_000])
            arrival_time = at(days=5, minutes=rng.randrange(-40, 40))
            payload = rows.make_payload(
                **_generate_tick_fields(rng, arrival_time)
            ) | rng.choice(schema_drift_fields)
            messages.append(
                rows.make_message(
                    offset,
                    rng.choice([payload] * 9 + [rng.choice(corrupt_payloads)]),
                    partition,
                    broker_ts=arrival_time,
                )
            )
    return messages


def _generate_responses(rng: random.Random) -> list[dict]:
    unusable_bodies = [
        None,
        "",
        "<html>\n</html>",
        '{"fault": {"code": 429}}',
        '[{"id": "c1"',
        "[] trailing",
        "[]",
        " [\n] ",
    ]
    responses = []
    for i in range(150):
        elements = []
        for _ in range(rng.randrange(1, 6)):
            coin_index = rng.randrange(14)
            # Adjacent ids share tickers, which links the first ten into one connected component.
            ticker = (
                f"t-{coin_index + rng.randrange(2)}"
                if coin_index < 10
                else rng.choice(["aß", "ass", "--", "é", f"own{coin_index}"])
            )
            quote = rows.make_quote(
                rng.choice([f"c{coin_index}"] * 12 + [7, "", None]),
                rng.choice([ticker] * 12 + [None, 5]),
                rng.choice([1, 2.5, rng.random(), 0, "3", None]),
                rng.choice(
                    [format_source_timestamp(at(minutes=rng.randrange(4))), None]
                ),
                name=rng.choice(["Alpha", "Beta", None]),
            )
            elements.append(
                rng.choice([quote] * 9 + [None, 3, json.dumps(quote), [quote]])
            )
        responses.append(
            rows.make_response(
                i * 7 % 150,
                rng.choice(
                    [elements] * 5
                    + [json.dumps(elements, indent=1), rng.choice(unusable_bodies)]
                ),
                fetched_at=at(minutes=5 * rng.randrange(40)),
                requested_ids=[
                    rng.choice(["c0", "c1", "c4", "7", "", None])
                    for _ in range(rng.randrange(5))
                ],
                http_status=rng.choice([200] * 5 + [429, 502, None]),
            )
        )
    return responses
