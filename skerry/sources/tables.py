"""Input tables and their schemas. Each table is stored at `<source>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "minute_bars": (
        "bar_id BIGINT, symbol STRING, ts TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, "
        "close DOUBLE, volume BIGINT, exchange_tz STRING, received_at TIMESTAMP"
    ),
    "daily_bars": (
        "bar_id BIGINT, symbol STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, "
        "close DOUBLE, adj_close DOUBLE, volume BIGINT, price_hint INT, fetched_at TIMESTAMP"
    ),
    "corporate_actions": (
        "action_id BIGINT, symbol STRING, ex_date DATE, kind STRING, amount DOUBLE, "
        "numerator DOUBLE, denominator DOUBLE, fetched_at TIMESTAMP"
    ),
    "download_requests": (
        "request_id BIGINT, tickers STRING, period STRING, start_date DATE, end_date DATE, "
        "requested_at TIMESTAMP"
    ),
    "api_responses": (
        "response_id BIGINT, symbol STRING, endpoint STRING, param STRING, "
        "fetched_at TIMESTAMP, status INT, body STRING"
    ),
    "quote_pages": "page_id BIGINT, symbol STRING, kind STRING, fetched_at TIMESTAMP, html STRING",
    "digit_images": "image_id BIGINT, pixels ARRAY<INT>, label INT, map_x DOUBLE, map_y DOUBLE",
    "map_landmarks": "landmark_id BIGINT, pixels ARRAY<INT>, label INT, map_x DOUBLE, map_y DOUBLE",
    "model_predictions": (
        "prediction_id BIGINT, model_name STRING, image_id BIGINT, predicted INT, "
        "scored_at TIMESTAMP"
    ),
    "sampler_draws": "run_id BIGINT, chain_no INT, draw_no INT, value DOUBLE",
    "play_scripts": "script_id BIGINT, text STRING",
    "prompts": "prompt_id BIGINT, text STRING",
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory, without schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")
