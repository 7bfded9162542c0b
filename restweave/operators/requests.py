"""Request-level views over distinct attempts.

A *request* is the set of attempts with equal ``(run_id, request_url)``;
its *final attempt* is the one with the highest ``attempt``.  A request
succeeds when it has a good response.  Every view here is one hash
aggregation keyed by the request, so a hot key spreads over many requests
and never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restweave.functions.json import parse_document

REQUEST = ["run_id", "request_url"]


def with_good(attempts: DataFrame) -> DataFrame:
    """Adds ``good``: status 200 with a body that is one JSON document."""
    good = (F.col("status") == 200) & parse_document(F.col("body")).isNotNull()
    return attempts.withColumn("good", F.coalesce(good, F.lit(False)))


def requests(attempts: DataFrame) -> DataFrame:
    """One row per request with its outcome.

    Columns: ``spec_id, run_id, request_url, request_key, page, attempts,
    succeeded, final_status, final_error, first_requested_at,
    last_requested_at, first_attempt`` (struct of attempt 1: status, error,
    good; NULL when attempt 1 is missing)."""
    a = with_good(attempts.drop("good")) if "good" not in attempts.columns else attempts
    final = F.max_by(F.struct("status", "error", "requested_at", "elapsed_ms"), "attempt")
    first = F.min_by(F.struct("requested_at"), "attempt")
    attempt1 = F.max(
        F.when(F.col("attempt") == 1, F.struct("status", "error", "good", "requested_at"))
    )
    return a.groupBy(*REQUEST).agg(
        F.any_value("spec_id").alias("spec_id"),
        F.any_value("request_key").alias("request_key"),
        F.any_value("page").alias("page"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("good").alias("succeeded"),
        final.alias("_final"),
        first.alias("_first"),
        attempt1.alias("first_attempt"),
    ).select(
        "spec_id",
        *REQUEST,
        "request_key",
        "page",
        "attempts",
        "succeeded",
        F.col("_final.status").alias("final_status"),
        F.col("_final.error").alias("final_error"),
        F.col("_first.requested_at").alias("first_requested_at"),
        F.col("_final.requested_at").alias("last_requested_at"),
        "first_attempt",
    )


def seconds_between(later, earlier):
    """``later - earlier`` in seconds, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def failure_cause():
    """Cause of an attempt that is not a good response: ``http_<status>``,
    ``decode`` (status 200, body not JSON) or the error text up to its first
    colon (transport errors)."""
    return (
        F.when(F.col("status").isNotNull() & (F.col("status") != 200), F.concat(F.lit("http_"), F.col("status")))
        .when(F.col("status") == 200, F.lit("decode"))
        .otherwise(F.substring_index(F.col("error"), ":", 1))
    )
