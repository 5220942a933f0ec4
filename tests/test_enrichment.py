"""Tests for loading, monetary arithmetic and timestamp parsing. Malformed values are synthetic."""

import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.support import (
    column,
    make_df,
    make_purchases,
    collect_records,
    make_transactions_df,
)
from tillwise import schemas
from tillwise.functions.money import divide_half_up
from tillwise.operators.enrichment import enrich
from tillwise.operators.features import with_time_features
from tillwise.sources.inputs import SchemaMismatch, load_transactions, read_ledger


def expected_cents(price, quantity):
    if price is None or quantity is None or not math.isfinite(price):
        return None
    with localcontext(prec=400):
        cents = float(
            (Decimal(repr(price)) * quantity * 100).quantize(1, ROUND_HALF_UP)
        )
    return cents if abs(price) < 1e18 else pytest.approx(cents, rel=1e-15)


def parse_time_strict(text):
    try:
        parsed = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        return None
    return parsed if parsed.isoformat(" ") == text else None


def test_revenue_matches_decimal_arithmetic(spark):
    rng = random.Random(0)
    prices = [
        1.005,
        -1.005,
        2.675,
        0.145,
        1.0049999999999997,
        1 / 3,
        399999.9995,
        400000.005,
    ]
    prices += [
        0.0,
        1e-9,
        4012345678901.0,
        5e7,
        1e17,
        1e290,
        None,
        math.nan,
        math.inf,
        -math.inf,
    ]
    for _ in range(400):
        prices.append(
            round(rng.uniform(-1, 1) * 10 ** rng.randrange(8), rng.randrange(7))
        )
    pairs = [
        (p, q) for p in prices for q in (1, -1, 0, 3, 15, 2**31 - 1, -(2**31), None)
    ]
    df = make_transactions_df(
        spark, unit_price=[p for p, _ in pairs], quantity=[q for _, q in pairs]
    )
    assert column(df, "revenue_cents") == [expected_cents(*pair) for pair in pairs]


def test_divide_half_up_rounds_ties_away_from_zero(spark):
    operands_df = spark.range(-12 * 9, 12 * 9).selectExpr(
        "id div 9 AS a", "pmod(id, 9) - 4 AS b"
    )
    for row in collect_records(
        operands_df.withColumn("q", divide_half_up(col("a"), col("b")))
    ):
        expected = (
            (Decimal(row["a"]) / row["b"]).quantize(1, ROUND_HALF_UP)
            if row["b"]
            else None
        )
        assert row["q"] == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_parses_only_valid_exact_format_timestamps_in_any_time_zone(
    spark, configure, zone
):
    configure("spark.sql.session.timeZone", zone)
    valid = "2024-02-29 23:59:59"
    inputs = [
        valid,
        None,
        "",
        "2025-03-09 02:30:00",
        "2011-12-30 12:00:00",
        "0000-01-01 00:00:00",
    ]
    inputs += [
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "2024-01-01 24:00:00",
        valid[:10],
    ]
    inputs += ["2024-01-01 23:59:60", "2024-01-01 1:2:3.45", "２０２４-01-01 00:00:00"]
    for index in range(len(valid) + 1):
        for char in ("", *"039 -:.TZ+\n"):
            inputs += [valid[:index] + char + valid[index + skip :] for skip in (0, 1)]
    rng = random.Random(0)
    for _ in range(5000):
        inputs.append(
            "".join(
                rng.choice("01 -:.TZ+é") if rng.random() < 0.15 else c for c in valid
            )
        )
    event_times = column(make_transactions_df(spark, timestamp=inputs), "event_time")
    assert event_times == [parse_time_strict(text) for text in inputs]


def test_time_features_in_daylight_saving_gap(spark):
    features_df = with_time_features(
        make_transactions_df(spark, timestamp=["2025-03-09 02:30:00"])
    )
    result = features_df.select(
        "hour", "day", "dayofweek", "month", "is_weekend"
    ).first()
    assert result == (2, 9, 1, 3, 1)


def test_parses_custom_timestamp_format(spark):
    ledger_df = make_df(
        spark,
        make_purchases(timestamp=["09/03/2025 02:30", "30/02/2025 10:00", "noon"]),
    )
    event_times = column(enrich(ledger_df, "dd/MM/yyyy HH:mm"), "event_time")
    assert event_times == [datetime(2025, 3, 9, 2, 30), None, None]


def test_strict_mode_fails_on_malformed_but_not_on_missing_timestamps(spark):
    missing_df = make_df(spark, make_purchases(timestamp=[None, ""]))
    assert column(enrich(missing_df, strict=True), "event_time") == [None, None]
    malformed_df = make_df(spark, make_purchases(timestamp=["2025-02-30 10:00:00"]))
    with pytest.raises(PySparkException, match="Malformed timestamp: 2025-02-30"):
        enrich(malformed_df, strict=True).collect()


def test_read_ledger_raises_on_schema_mismatch(spark, tmp_path):
    invalid_df = (
        make_df(spark, make_purchases(quantity=[1]))
        .drop("region")
        .withColumn("quantity", lit(1.5))
    )
    invalid_df.write.parquet(str(tmp_path / "retail_transactions.parquet"))
    with pytest.raises(
        SchemaMismatch, match="region is missing; quantity is double, not integer"
    ):
        read_ledger(spark, str(tmp_path))


def test_load_transactions_maps_source_columns_to_ledger_schema(spark):
    rows = make_purchases(customer=["Ada"])
    source_df = (
        make_df(spark, rows)
        .withColumnRenamed("customer", "buyer")
        .drop("payment_method")
    )
    source_df = source_df.withColumn("id", col("id").cast("int"))
    ledger_df = load_transactions(
        source_df, {"customer": "buyer", "payment_method": lit("cash")}
    )
    assert ledger_df.schema.simpleString() == schemas.LEDGER_SCHEMA.simpleString()
    assert collect_records(ledger_df) == rows
