"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant reads the landing tables registered as views under their
names; the tests run them with DuckDB on the same Parquet files and compare
with the Spark jobs.  A *good response* is status 200 with a valid JSON
body; a request is ``(run_id, request_url)``.
"""

_ATTEMPTS = """
attempts AS (
    SELECT * FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY response_id) = 1
),
graded AS (
    SELECT *, coalesce(status = 200 AND json_valid(body), false) AS good FROM attempts
)"""

_REQUESTS = _ATTEMPTS + """,
requests AS (
    SELECT run_id, request_url,
           any_value(spec_id) AS spec_id, any_value(request_key) AS request_key, any_value(page) AS page,
           count(*) AS attempts, bool_or(good) AS succeeded,
           arg_max_null(status, attempt) AS final_status, arg_max_null(error, attempt) AS final_error,
           arg_min(requested_at, attempt) AS first_requested_at,
           arg_max(requested_at, attempt) AS last_requested_at
    FROM graded GROUP BY run_id, request_url
)"""

LAND_RESPONSES = "WITH" + _ATTEMPTS + "\nSELECT * EXCLUDE (good) FROM graded"

DUPLICATE_LANDINGS = """
SELECT response_id, any_value(spec_id) AS spec_id, count(*) AS copies,
       count(DISTINCT struct_pack(spec_id, run_id, task_name, executor_id, partition_id, request_key, page,
             attempt, request_url, status, error, body, elapsed_ms, requested_at, landed_at)) = 1 AS identical
FROM api_responses GROUP BY response_id HAVING count(*) > 1
"""

LATE_LANDINGS = "WITH" + _ATTEMPTS + """,
delays AS (SELECT *, (epoch_us(landed_at) - epoch_us(requested_at)) / 1e6 AS delay_s FROM attempts),
run_end AS (SELECT run_id, max(landed_at) AS run_landed FROM delays WHERE delay_s <= 3600 GROUP BY run_id)
SELECT d.response_id, d.spec_id, d.run_id, d.requested_at, d.landed_at, d.delay_s,
       coalesce(d.landed_at > r.run_landed, false) AS landed_after_run
FROM delays d LEFT JOIN run_end r USING (run_id)
WHERE d.delay_s > 3600
"""

FAILED_REQUESTS = "WITH" + _REQUESTS + """
SELECT spec_id, run_id, request_url, request_key, page, attempts, final_status, final_error, last_requested_at
FROM requests WHERE NOT succeeded
"""

RETRY_OUTCOMES = "WITH" + _REQUESTS + """,
first_attempts AS (
    SELECT run_id, request_url,
           CASE WHEN good THEN NULL WHEN status IS NOT NULL THEN CAST(status AS VARCHAR) ELSE error END
               AS first_failure
    FROM graded WHERE attempt = 1
)
SELECT r.spec_id, r.run_id, r.request_url, r.attempts, r.succeeded, r.final_status,
       (epoch_us(r.last_requested_at) - epoch_us(r.first_requested_at)) / 1e6 AS retry_span_s,
       f.first_failure
FROM requests r LEFT JOIN first_attempts f USING (run_id, request_url)
"""

AUTH_FAILURES = "WITH" + _REQUESTS + """
SELECT spec_id, run_id, count(*) AS requests,
       count(*) FILTER (WHERE final_status IN (401, 403)) AS auth_rejected,
       count(*) FILTER (WHERE final_status IN (401, 403)) = count(*) AS all_rejected
FROM requests GROUP BY spec_id, run_id
"""

ERROR_BREAKDOWN = "WITH" + _ATTEMPTS + """,
totals AS (SELECT spec_id, count(*) AS n FROM graded GROUP BY spec_id),
causes AS (
    SELECT spec_id,
           CASE WHEN status IS NOT NULL AND status <> 200 THEN 'http_' || status
                WHEN status = 200 THEN 'decode'
                ELSE split_part(error, ':', 1) END AS cause,
           count(*) AS attempts
    FROM graded WHERE NOT good GROUP BY ALL
)
SELECT c.spec_id, c.cause, c.attempts, c.attempts / t.n AS share,
       CAST(dense_rank() OVER (PARTITION BY c.spec_id ORDER BY c.attempts DESC) AS INTEGER) AS rank
FROM causes c JOIN totals t USING (spec_id)
"""

THROTTLE_CHECK = "WITH" + _ATTEMPTS + """,
gaps AS (
    SELECT run_id, partition_id,
           (epoch_us(requested_at) - epoch_us(lag(requested_at) OVER (
               PARTITION BY run_id, partition_id ORDER BY requested_at, response_id))) / 1e6 AS gap
    FROM attempts WHERE attempt = 1
)
SELECT run_id, partition_id, count(*) AS requests, min(gap) AS min_gap_s,
       count(*) FILTER (WHERE gap < 1.0) AS violations
FROM gaps GROUP BY run_id, partition_id
"""

BACKOFF_CHECK = "WITH" + _ATTEMPTS + """
SELECT a.response_id, a.run_id, a.request_url, a.attempt,
       (epoch_us(a.requested_at) - epoch_us(p.requested_at)) / 1e6
           - coalesce(p.elapsed_ms / 1000.0, 10.0) AS wait_s,
       CASE WHEN a.attempt = 2 THEN 2.0 ELSE 4.0 END AS expected_s,
       (epoch_us(a.requested_at) - epoch_us(p.requested_at)) / 1e6
           - coalesce(p.elapsed_ms / 1000.0, 10.0) >= (CASE WHEN a.attempt = 2 THEN 2.0 ELSE 4.0 END) - 0.001
           AS compliant
FROM attempts a JOIN attempts p
  ON p.run_id = a.run_id AND p.request_url = a.request_url AND p.attempt = a.attempt - 1
WHERE a.attempt IN (2, 3)
"""

KEY_SKEW_REPORT = "WITH" + _ATTEMPTS + """,
per_key AS (
    SELECT spec_id, request_key, count(*) AS attempts, count(DISTINCT page) AS pages
    FROM attempts WHERE request_key IS NOT NULL GROUP BY ALL
)
SELECT spec_id, request_key, attempts, pages,
       attempts / sum(attempts) OVER (PARTITION BY spec_id) AS share,
       CAST(row_number() OVER (PARTITION BY spec_id ORDER BY attempts DESC, request_key) AS INTEGER) AS rank
FROM per_key
"""

STRAGGLER_PARTITIONS = "WITH" + _ATTEMPTS + """,
tasks AS (
    SELECT run_id, partition_id,
           min(requested_at) AS started,
           arg_max(epoch_us(requested_at) + coalesce(elapsed_ms * 1000, 10000000), requested_at) AS end_us,
           arg_min(executor_id, requested_at) AS executor_id,
           count(DISTINCT request_url) AS requests
    FROM attempts GROUP BY run_id, partition_id
),
durations AS (SELECT *, (end_us - epoch_us(started)) / 1e6 AS duration_s FROM tasks),
medians AS (
    SELECT run_id, count(*) AS n, quantile_disc(duration_s, 0.5) AS median_s FROM durations GROUP BY run_id
)
SELECT d.run_id, d.partition_id, d.executor_id, d.requests, d.duration_s, m.median_s
FROM durations d JOIN medians m USING (run_id)
WHERE m.n >= 2 AND d.duration_s > 2 * m.median_s
"""

RESUME_AFTER_STOP = "WITH" + _ATTEMPTS + """
SELECT any_value(spec_id) AS spec_id, run_id, request_url, any_value(request_key) AS request_key,
       any_value(page) AS page,
       count(*) FILTER (WHERE landed_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00') AS landed_attempts
FROM graded GROUP BY run_id, request_url
HAVING NOT coalesce(bool_or(good AND landed_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00'), false)
"""

ENDPOINT_HEALTH_DAILY = "WITH" + _ATTEMPTS + """,
dated AS (
    SELECT *, CAST(timezone('UTC', min_by(requested_at, attempt) OVER (PARTITION BY run_id, request_url)) AS DATE)
              AS day
    FROM graded
),
per_request AS (
    SELECT spec_id, day, run_id, request_url, count(*) AS n, bool_or(good) AS ok FROM dated GROUP BY ALL
),
req AS (
    SELECT spec_id, day, count(*) AS requests, count(*) FILTER (WHERE ok) AS succeeded, sum(n) AS attempts,
           count(*) FILTER (WHERE n > 1) AS retried, count(*) FILTER (WHERE NOT ok) AS failed
    FROM per_request GROUP BY ALL
),
lat AS (
    SELECT spec_id, day, quantile_disc(elapsed_ms, 0.5) AS p50_ms, quantile_disc(elapsed_ms, 0.95) AS p95_ms
    FROM dated GROUP BY ALL
)
SELECT r.spec_id, r.day, r.requests, r.succeeded, CAST(r.attempts AS BIGINT) AS attempts, r.retried, r.failed,
       l.p50_ms, l.p95_ms
FROM req r JOIN lat l USING (spec_id, day)
"""

KEY_LIST_CLEAN = """
WITH pieces AS (
    SELECT key_id, spec_id, list_name, string_split(raw_value, ',') AS parts FROM fetch_keys
),
numbered AS (
    SELECT key_id, spec_id, list_name, CAST(i AS INTEGER) AS ordinal,
           regexp_replace(parts[i], '^\\s+|\\s+$', '', 'g') AS key_value
    FROM pieces, range(1, len(parts) + 1) t(i)
)
SELECT * FROM numbered WHERE key_value <> ''
"""

PARSE_SCHEMA_DOCS = """
WITH docs AS (
    SELECT schema_id, json_extract(schema_json, '$.fields') AS fields FROM schema_docs
),
fields AS (
    SELECT schema_id, CAST(i + 1 AS INTEGER) AS ordinal, json_extract(fields, '$[' || i || ']') AS f
    FROM docs, range(0, CAST(json_array_length(fields) AS BIGINT)) t(i)
)
SELECT schema_id, ordinal, json_extract_string(f, '$.name') AS name,
       json_extract_string(f, '$.type') AS declared,
       CASE WHEN lower(json_extract_string(f, '$.type')) IN ('string', 'long', 'double', 'boolean', 'timestamp')
            THEN lower(json_extract_string(f, '$.type')) ELSE 'string' END AS type,
       coalesce(CAST(json_extract(f, '$.nullable') AS BOOLEAN), true) AS nullable
FROM fields
"""
