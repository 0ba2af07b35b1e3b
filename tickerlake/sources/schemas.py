"""Declared schemas of the warehouse tables and of the published results.

Table schemas are what every job reads with; ``warehouse_schema_check``
compares the stored files against them. Response schemas mark the fields a
published record must carry (``nullable=False``): rows that break them are
reported, not dropped.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(ddl: str) -> StructType:
    """Build a StructType from ``name TYPE, ...`` with every column nullable."""
    types = {
        "STRING": StringType(),
        "BIGINT": LongType(),
        "INT": IntegerType(),
        "DOUBLE": DoubleType(),
        "DATE": DateType(),
        "TIMESTAMP_NTZ": TimestampNTZType(),
        "BOOLEAN": BooleanType(),
    }
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# Warehouse tables, in the column order they are stored.
TABLE_SCHEMAS: dict[str, StructType] = {
    "dim_dates": _schema(
        "date_id BIGINT, full_date DATE, year INT, month INT, day_of_week INT"
    ),
    "dim_currencies": _schema(
        "currency_id STRING, currency_code STRING, description STRING"
    ),
    "dim_coin_mapping": _schema("coin_id STRING, currency_id STRING"),
    "fact_coin_metrics": _schema(
        "coin_id STRING, date_id BIGINT, api_timestamp TIMESTAMP_NTZ, "
        "price_usd DOUBLE, percent_change_24h DOUBLE, percent_change_7d DOUBLE, "
        "market_cap_usd DOUBLE, volume24 DOUBLE, csupply DOUBLE, tsupply DOUBLE, "
        "msupply DOUBLE"
    ),
    "fact_price_history": _schema(
        "coin_id STRING, date_id BIGINT, open DOUBLE, high DOUBLE, low DOUBLE, "
        "close DOUBLE, volume DOUBLE"
    ),
    "fact_market_global": _schema(
        "market_id BIGINT, date_id BIGINT, updated_at TIMESTAMP_NTZ, "
        "active_cryptocurrencies INT, markets INT, "
        "market_cap_change_percentage_24h_usd DOUBLE"
    ),
    "fact_market_cap": _schema("market_id BIGINT, currency_id STRING, value DOUBLE"),
    "fact_market_volume": _schema(
        "market_id BIGINT, currency_id STRING, volume DOUBLE"
    ),
    "fact_news": _schema(
        "news_id BIGINT, title STRING, published_on TIMESTAMP_NTZ, url STRING, "
        "source_id STRING, sentiment STRING, score DOUBLE, keywords STRING, "
        "ingested_at TIMESTAMP_NTZ"
    ),
    "portfolio": _schema(
        "id BIGINT, user_id INT, coin_id STRING, quantity DOUBLE, avg_cost DOUBLE, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "portfolio_inserts": _schema(
        "id BIGINT, user_id INT, coin_id STRING, quantity DOUBLE, avg_cost DOUBLE, "
        "updated_at TIMESTAMP_NTZ"
    ),
}

def _response(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


_D, _S, _L = DoubleType(), StringType(), LongType()

# Published record shapes. ``False`` marks a required field.
RESPONSE_SCHEMAS: dict[str, StructType] = {
    "top_coins": _response(
        ("rank", _L, False), ("coin_id", _S, False), ("name", _S, False),
        ("symbol", _S, False), ("price", _D, False), ("change_24h", _D, True),
        ("market_cap", _D, True), ("volume", _D, True),
    ),
    "gainers": _response(
        ("coin_id", _S, False), ("name", _S, False), ("symbol", _S, False),
        ("price", _D, False), ("percent_change", _D, False),
    ),
    "sparklines": _response(
        ("coin_id", _S, False),
        ("sparkline_prices", ArrayType(DoubleType(), True), False),
    ),
    "market_change_reported": _response(("change_pct_market_1d", _D, True)),
    "volume_growth": _response(("volume_growth_pct", _D, True)),
    "market_sentiment": _response(
        ("average_sentiment_score", _D, True), ("market_sentiment_label", _S, True),
    ),
    "cap_growth_1d": _response(("change_pct_market_cap_calc", _D, True)),
    "cap_growth_7d": _response(("change_pct_market_7d", _D, True)),
    "cap_growth_30d": _response(("change_pct_market_30d", _D, True)),
    "news_item": _response(
        ("news_id", _L, True), ("title", _S, False),
        ("published_on", TimestampNTZType(), False), ("url", _S, False),
        ("source_id", _S, True), ("sentiment", _S, True), ("score", _D, True),
        ("keywords", _S, True),
    ),
    "coin_metrics": _response(
        ("coin_id", _S, False), ("market_cap_usd", _D, True), ("price_usd", _D, True),
        ("market_cap_change_pct_24h", _D, True), ("volume24", _D, True),
        ("volume_change_pct_24h", _D, True), ("fdv", _D, True),
        ("vol_per_mkt_cap_24h", _D, True), ("total_supply", _D, True),
        ("max_supply", _D, True), ("circulating_supply", _D, True),
    ),
    "price_candle": _response(
        ("coin_id", _S, False), ("date", DateType(), False), ("open", _D, True),
        ("high", _D, True), ("low", _D, True), ("close", _D, True),
        ("volume", _D, True),
    ),
    "coin_sparkline": _response(
        ("coin_id", _S, False), ("date", DateType(), False), ("price", _D, False),
    ),
}
