"""Helpers for raw quote API responses, shared by all endpoint parsers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.functions.documents import is_json_object, parse_json_document

RESPONSE_VERSION = ("fetched_at", "response_id")
OUTAGE_NOTICE = "Will be right back"


def filter_responses(responses: DataFrame, endpoint: str, *params: str) -> DataFrame:
    """Filter responses by endpoint and, optionally, by `params`."""
    endpoint_df = responses.filter(F.col("endpoint") == endpoint)
    return endpoint_df.filter(F.col("param").isin(*params)) if params else endpoint_df


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate redelivered responses by `response_id`."""
    return responses.dropDuplicates(["response_id"])


def parse_response_body(responses: DataFrame, fields: str) -> DataFrame:
    """Replace `body` with the parsed `document` and `unreadable`, the failure reason (null on success)."""
    body, parsed = F.col("body"), F.col("parsed")
    failure_reason = (
        F.when(body.isNull(), "no_body")
        .when(is_json_object(parsed), F.lit(None))
        .when(body.contains(OUTAGE_NOTICE), "outage")
        .otherwise("malformed")
    )
    # Exploding a single-element array prevents each downstream filter from reparsing the body.
    parsed_df = responses.withColumn(
        "parsed", F.explode(F.array(parse_json_document(body, fields)))
    )
    return parsed_df.withColumns(
        {
            "unreadable": failure_reason,
            "mentions_outage": body.contains(OUTAGE_NOTICE),
            "document": parsed["document"],
        }
    ).drop("body", "parsed")
