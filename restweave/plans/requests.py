"""Jobs over landed attempts: landing hygiene, failures, retries, health.

All inputs are distinct attempts (landed copies count once) unless a job is
about the copies themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restweave.operators import requests as Q
from restweave.operators.ranking import rank_within
from restweave.session import scratch_path
from restweave.sources.landing import attempts, judged_attempts, raw_attempts, read_if_there

# Request timeout: the wait assumed for an attempt that never answered.
REQUEST_TIMEOUT_S = 10.0
# Waits before the second and third attempt of a request.
BACKOFF_S = {2: 2.0, 3: 4.0}
# Minimum interval between first attempts of one task.
THROTTLE_S = 1.0


# ---------------------------------------------------------------- landing


def land_responses(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The raw attempt table once, landed copies collapsed, nothing else
    dropped; column values byte-for-byte the input's.

    Written to the landing table at ``path`` (by default a new one under the
    checkpoint folder) and read back from it."""
    path = path or scratch_path(spark, "landing")
    found = attempts(spark, folder)
    write_landing(found, path)
    landed = spark.read.parquet(path)
    return landed.select(*[F.col(f.name).cast(f.dataType) for f in found.schema])


def write_landing(df: DataFrame, path: str) -> None:
    """Append the attempts that the landing table at ``path`` does not hold
    yet, partitioned by ``spec_id`` and UTC date of ``requested_at``.  A rerun
    adds nothing, and a late attempt leaves the others of its day alone."""
    new = df.dropDuplicates(["response_id"]).withColumn("request_date", F.to_date("requested_at"))
    landed = read_if_there(df.sparkSession, path)
    if landed is not None:
        new = new.join(landed.select("response_id"), "response_id", "left_anti")
    new.write.mode("append").partitionBy("spec_id", "request_date").parquet(path)


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Response ids landed more than once, with the copy count and whether
    all copies are equal in every column."""
    raw = raw_attempts(spark, folder)
    row = F.struct(*[F.col(c) for c in raw.columns])
    return (
        raw.groupBy("response_id")
        .agg(
            F.any_value("spec_id").alias("spec_id"),
            F.count(F.lit(1)).alias("copies"),
            F.min(row).eqNullSafe(F.max(row)).alias("identical"),
        )
        .where(F.col("copies") > 1)
    )


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts landed more than an hour after they were sent, and whether
    they landed after the rest of their run."""
    a = attempts(spark, folder, bodies=False).withColumn("delay_s", Q.seconds_between("landed_at", "requested_at"))
    late = F.col("delay_s") > 3600
    on_time_end = a.where(~late).groupBy("run_id").agg(F.max("landed_at").alias("_run_landed"))
    return (
        a.where(late)
        .join(on_time_end, "run_id", "left")
        .select(
            "response_id",
            "spec_id",
            "run_id",
            "requested_at",
            "landed_at",
            "delay_s",
            F.coalesce(F.col("landed_at") > F.col("_run_landed"), F.lit(False)).alias("landed_after_run"),
        )
    )


def parse_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every landed body: ``null``, ``empty``, ``invalid`` or its
    root JSON kind, and whether any object in it repeats a key."""
    from restweave.functions import json as J
    from restweave.operators.documents import with_repeated_keys
    from restweave.operators.records import DOC, computed_once

    a = attempts(spark, folder).select("response_id", "spec_id", "status", "body")
    parsed = computed_once(a, DOC, J.parse_document("body"))
    kinds = parsed.withColumn("kind", J.document_kind("body", DOC))
    usable = ~F.col("kind").isin("null", "empty", "invalid")
    return with_repeated_keys(kinds, "body", "dup_keys").select(
        "response_id",
        "spec_id",
        "status",
        "kind",
        F.when(usable, F.col("dup_keys")).alias("dup_keys"),
    )


# --------------------------------------------------------------- requests


def failed_requests(spark: SparkSession, folder: str, where: Column | None = None) -> DataFrame:
    """Requests that never got a good response, with their final outcome.
    ``where`` chooses the attempts that are read."""
    r = Q.requests(judged_attempts(spark, folder, where))
    return r.where(~F.col("succeeded")).select(
        "spec_id",
        "run_id",
        "request_url",
        "request_key",
        "page",
        "attempts",
        "final_status",
        "final_error",
        "last_requested_at",
    )


def failed_requests_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All failed requests as written to the failures table ``out``, a new
    folder, by default under the checkpoint folder."""
    out, failed = out or scratch_path(spark, "failures"), failed_requests(spark, folder)
    failed.write.parquet(out)
    return spark.read.schema(failed.schema).parquet(out)


def failed_requests_of(spark: SparkSession, folder: str, *spec_ids: int) -> DataFrame:
    """Failed requests of the given specs, or of all, with secret parameter values in the
    request URL replaced by ``***`` so the table can be shared."""
    from restweave.plans.audit import redact_url

    failed = failed_requests(spark, folder, F.col("spec_id").isin([*spec_ids]) if spec_ids else None)
    return failed.withColumn("request_url", redact_url(F.col("request_url")))


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: attempts, success, final status, the time retries spanned
    and what went wrong on the first attempt."""
    r = Q.requests(judged_attempts(spark, folder))
    fa = F.col("first_attempt")
    first_failure = (
        F.when(fa.isNull() | fa["good"], F.lit(None).cast("string"))
        .when(fa["status"].isNotNull(), fa["status"].cast("string"))
        .otherwise(fa["error"])
    )
    return r.select(
        "spec_id",
        "run_id",
        "request_url",
        "attempts",
        "succeeded",
        "final_status",
        Q.seconds_between("last_requested_at", "first_requested_at").alias("retry_span_s"),
        first_failure.alias("first_failure"),
    )


def auth_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per spec and run: requests, requests whose final attempt was rejected
    for credentials (401/403), and whether all were."""
    r = Q.requests(judged_attempts(spark, folder))
    rejected = F.coalesce(F.col("final_status").isin(401, 403), F.lit(False))
    return (
        r.groupBy("spec_id", "run_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(rejected, 1)).alias("auth_rejected"),
        )
        .withColumn("all_rejected", F.col("auth_rejected") == F.col("requests"))
    )


def resume_after_stop(spark: SparkSession, folder: str, cutoff: dt.datetime | None = None, ledger: str | None = None) -> DataFrame:
    """Requests that a restart after a stop at ``cutoff`` must fetch again: those
    without a good response landed at or before the cutoff, with the attempts
    made until then.

    The completed requests are written to ``ledger`` (a new folder), a checkpoint
    that later restarts can read without judging any body again."""
    cutoff = cutoff or dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)
    landed = F.col("landed_at") <= F.lit(cutoff).cast("timestamp")
    per_request = judged_attempts(spark, folder).groupBy(*Q.REQUEST).agg(
        F.any_value("spec_id").alias("spec_id"),
        F.any_value("request_key").alias("request_key"),
        F.any_value("page").alias("page"),
        F.count(F.when(landed, 1)).alias("landed_attempts"),
        F.max(F.col("good") & landed).alias("completed"),
    )
    ledger = ledger or scratch_path(spark, "completed-requests")
    per_request.write.partitionBy("completed").parquet(ledger)
    return spark.read.schema(per_request.schema).parquet(ledger).where(~F.col("completed")).select(
        "spec_id", "run_id", "request_url", "request_key", "page", "landed_attempts"
    )


def request_params(spark: SparkSession, folder: str) -> DataFrame:
    """Split each request URL into endpoint URL and query parameters, and
    check the ``page`` and key (``account``/``customer``) parameters against
    the page and key columns."""
    from restweave.functions.urls import endpoint_url, query_params

    a = attempts(spark, folder, bodies=False).groupBy(*Q.REQUEST).agg(
        F.any_value("page").alias("page"), F.any_value("request_key").alias("request_key")
    )
    p = a.withColumn("params", query_params("request_url"))
    page_param = F.col("params")["page"]
    key_param = F.coalesce(F.col("params")["account"], F.col("params")["customer"])
    page_text = F.col("page").cast("string")
    return p.select(
        *Q.REQUEST,
        endpoint_url("request_url").alias("endpoint_url"),
        "params",
        F.coalesce(page_param == page_text, page_param.isNull() & page_text.isNull()).alias("page_ok"),
        F.coalesce(key_param == F.col("request_key"), key_param.isNull() & F.col("request_key").isNull()).alias(
            "key_ok"
        ),
    )


# ------------------------------------------------------------- timing checks


def backoff_check(spark: SparkSession, folder: str) -> DataFrame:
    """Retries and the wait before them: requested_at minus the previous
    attempt's requested_at and response time (the timeout when it never
    answered), against 2 s before attempt 2 and 4 s before attempt 3."""
    a = attempts(spark, folder, bodies=False).select(
        "response_id", "run_id", "request_url", "attempt", "requested_at", "elapsed_ms"
    )
    prev = a.select(
        "run_id",
        "request_url",
        (F.col("attempt") + 1).alias("attempt"),
        F.col("requested_at").alias("_prev_at"),
        F.col("elapsed_ms").alias("_prev_ms"),
    )
    retries = a.where(F.col("attempt").isin(2, 3)).join(prev, ["run_id", "request_url", "attempt"], "inner")
    prev_s = F.coalesce(F.col("_prev_ms") / 1000.0, F.lit(REQUEST_TIMEOUT_S))
    wait = Q.seconds_between("requested_at", "_prev_at") - prev_s
    expected = F.when(F.col("attempt") == 2, F.lit(BACKOFF_S[2])).otherwise(F.lit(BACKOFF_S[3]))
    return retries.select(
        "response_id",
        "run_id",
        "request_url",
        "attempt",
        wait.alias("wait_s"),
        expected.alias("expected_s"),
        (wait >= expected - 0.001).alias("compliant"),
    )


def throttle_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per task (run, partition): first attempts, the smallest gap between
    consecutive first attempts and the number of gaps under one second.

    A task sends a bounded number of requests (its pages or keys), so the
    window per task stays small."""
    a = attempts(spark, folder, F.col("attempt") == 1, bodies=False)
    w = Window.partitionBy("run_id", "partition_id").orderBy("requested_at", "response_id")
    gaps = a.withColumn("_gap", Q.seconds_between(F.col("requested_at"), F.lag("requested_at").over(w)))
    return gaps.groupBy("run_id", "partition_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("_gap").alias("min_gap_s"),
        F.count(F.when(F.col("_gap") < THROTTLE_S, 1)).alias("violations"),
    )


def straggler_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks that ran more than twice the lower median task duration of their
    run (runs with at least two tasks)."""
    a = attempts(spark, folder, bodies=False)
    end = F.col("requested_at") + F.make_dt_interval(
        secs=F.coalesce(F.col("elapsed_ms") / 1000.0, F.lit(REQUEST_TIMEOUT_S)).cast("decimal(18,6)")
    )
    tasks = a.groupBy("run_id", "partition_id").agg(
        F.min("requested_at").alias("_start"),
        F.max_by(end, "requested_at").alias("_end"),
        F.min_by("executor_id", "requested_at").alias("executor_id"),
        F.count_distinct("request_url").alias("requests"),
    ).withColumn("duration_s", Q.seconds_between("_end", "_start"))
    medians = tasks.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_tasks"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_s)").alias("median_s"),
    )
    return (
        tasks.join(medians.where(F.col("_tasks") >= 2), "run_id")
        .where(F.col("duration_s") > 2 * F.col("median_s"))
        .select("run_id", "partition_id", "executor_id", "requests", "duration_s", "median_s")
    )


# ------------------------------------------------------------ health views


def error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Failure causes per spec with counts, share of all attempts and a
    dense rank.  The cause vocabulary (statuses and error types) is small,
    so the per-spec ranking window is small too."""
    a = judged_attempts(spark, folder)
    totals = a.groupBy("spec_id").agg(F.count(F.lit(1)).alias("_all"))
    causes = (
        a.where(~F.col("good"))
        .withColumn("cause", Q.failure_cause())
        .groupBy("spec_id", "cause")
        .agg(F.count(F.lit(1)).alias("attempts"))
        .join(totals, "spec_id")
    )
    w = Window.partitionBy("spec_id").orderBy(F.desc("attempts"))
    return causes.select(
        "spec_id",
        "cause",
        "attempts",
        (F.col("attempts") / F.col("_all")).alias("share"),
        F.dense_rank().over(w).cast("int").alias("rank"),
    )


def endpoint_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per spec and UTC day of each request's first attempt: requests,
    successes, attempts, retried and failed requests, and exact p50/p95
    latency (the ceil(q*n)-th smallest)."""
    a = judged_attempts(spark, folder)
    w_req = Window.partitionBy(*Q.REQUEST)
    dated = a.withColumn("day", F.to_date(F.min_by("requested_at", "attempt").over(w_req)))
    per_req = dated.groupBy("spec_id", "day", *Q.REQUEST).agg(
        F.count(F.lit(1)).alias("_n"), F.max("good").alias("_ok")
    )
    req_stats = per_req.groupBy("spec_id", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("_ok"), 1)).alias("succeeded"),
        F.sum("_n").alias("attempts"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("retried"),
        F.count(F.when(~F.col("_ok"), 1)).alias("failed"),
    )
    latency = dated.groupBy("spec_id", "day").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY elapsed_ms)").alias("p50_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY elapsed_ms)").alias("p95_ms"),
    )
    return req_stats.join(latency, ["spec_id", "day"]).select(
        "spec_id",
        "day",
        "requests",
        "succeeded",
        "attempts",
        "retried",
        "failed",
        F.col("p50_ms").cast("bigint").alias("p50_ms"),
        F.col("p95_ms").cast("bigint").alias("p95_ms"),
    )


def key_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """How attempts spread over request keys per spec: attempts, distinct
    pages, share and a unique rank (most attempts first, ties by key).

    Ranking uses a global sort rather than a per-spec window, because one
    spec's keys can be most of the table."""
    a = attempts(spark, folder, F.col("request_key").isNotNull(), bodies=False)
    per_key = a.groupBy("spec_id", "request_key").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("page").alias("pages")
    )
    totals = per_key.groupBy("spec_id").agg(F.sum("attempts").alias("_all"))
    ranked = rank_within(per_key, ["spec_id"], [F.desc("attempts"), F.asc("request_key")])
    return ranked.join(totals, "spec_id").select(
        "spec_id",
        "request_key",
        "attempts",
        "pages",
        (F.col("attempts") / F.col("_all")).alias("share"),
        "rank",
    )


# ------------------------------------------------------ approximate views


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per spec: exact count of latencies and approximate p50/p90/p99 from a
    mergeable quantile sketch (rank error at most 1/10000 of n), each an
    observed latency."""
    a = attempts(spark, folder, F.col("elapsed_ms").isNotNull(), bodies=False)
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], 10000)
    return a.groupBy("spec_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "spec_id", "n",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p90_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
    )


HEAVY_SHARE = 0.05


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Hot request keys per spec: keys taking at least 5% of the spec's
    keyed attempts.  Per-key counts come from a map-side combined
    aggregation, so they are exact and the hot key never concentrates."""
    a = attempts(spark, folder, F.col("request_key").isNotNull(), bodies=False)
    per_key = a.groupBy("spec_id", "request_key").agg(F.count(F.lit(1)).alias("attempts"))
    totals = per_key.groupBy("spec_id").agg(F.sum("attempts").alias("_n"))
    return (
        per_key.join(totals, "spec_id")
        .where(F.col("attempts") >= F.lit(HEAVY_SHARE) * F.col("_n"))
        .select("spec_id", "request_key", "attempts")
    )
