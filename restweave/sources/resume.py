"""Scans that go on where they stopped.

The requests of a scan are sent in portions.  The responses of a portion are
published as one version of a table, and that table is also the ledger of what
is done: a request is done once a good response to it has been published.  So
responses and ledger can't disagree, whenever the scan is stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restweave.operators.ranking import global_row_number
from restweave.sources.fetch import fetch_planned, succeeded
from restweave.sources.http import Policy
from restweave.sources.versions import VERSION, VersionedTable

RESPONSES = "responses"


def all_requests(plan: DataFrame) -> DataFrame:
    """The single requests of a plan of page ranges: its rows once for each
    ``page``, with NULL for a request without pages."""
    pages = F.when(F.col("first_page").isNull(), F.array(F.lit(None).cast("long"))).otherwise(F.sequence("first_page", "last_page"))
    others = [c for c in plan.columns if c not in ("first_page", "last_page", "task_no")]
    return plan.select(*others, F.explode(pages).alias("page"))


def missing_requests(requests: DataFrame, ledger: VersionedTable) -> DataFrame:
    """The ``requests`` (equal in all their columns to a request that was sent)
    that have no good response in ``ledger`` yet."""
    responses = ledger.read(RESPONSES)
    if responses is None:
        return requests
    done = succeeded(responses).select(*[F.col(c).alias(f"_{c}") for c in requests.columns]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in requests.columns]
    return requests.join(done, same, "left_anti")


def fetch_missing(
    requests: DataFrame,
    policy: Policy,
    ledger: VersionedTable,
    transport_factory: Callable[[dict], object] | None = None,
    key_col: str | None = None,
    tasks: int = 8,
    chunk_size: int = 10,
) -> DataFrame:
    """Sends the ``requests`` that ``ledger`` lacks and returns all its responses.

    ``requests`` has a ``page`` column and what else tells requests apart, such
    as a key; see :func:`all_requests`.  At most ``tasks`` tasks of ``chunk_size``
    requests each are sent before their responses are published: a stop costs no
    more than these.  A request that failed for good is published with its error
    and sent again by the next run."""
    columns = requests.columns
    missing = missing_requests(requests.distinct(), ledger)
    # Numbered once, so that all portions agree on who sends what.
    numbered = global_row_number(missing, [F.col(c) for c in columns], "_row")
    count = numbered.count()
    portion = tasks * chunk_size
    for start in range(0, count, portion):
        place = F.col("_row") - 1 - start
        units = numbered.where((place >= 0) & (place < portion)).select(
            *[c for c in columns if c != "page"],
            (F.floor(place / chunk_size) + 1).cast("int").alias("task_no"),
            F.col("page").alias("first_page"),
            F.col("page").alias("last_page"),
        )
        sent = fetch_planned(units, policy, transport_factory, key_col)
        ledger.publish({RESPONSES: sent.drop("task_no", "first_page", "last_page")})
    responses = ledger.read(RESPONSES)
    return requests.limit(0) if responses is None else responses.drop(VERSION)
