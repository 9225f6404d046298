"""Track ingested fetch attempts so that each crawl round processes the response log incrementally.

A digest is stored for each minute of the log. A round scans only the log's metadata columns, and
compares individual attempts only in minutes whose digest has changed. This detects late-arriving
rows of any age without shuffling the rest of the log or the attempt history.

Page bodies are read only for the attempts a round requests, and only within the time range in which
they were fetched, so most of the log is skipped if it is stored in arrival order.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from linernotes import site
from linernotes.operators.joins import filter_by_keys, filter_and_deduplicate
from linernotes.plans.crawl import is_successful
from linernotes.session import run_concurrently
from linernotes.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_aggregate,
)
from linernotes.sources.store import Draft, Snapshot

ATTEMPT_KEY = ["url", "attempt"]
# Spark sizes tasks by compressed bytes, which is a poor estimate of the markup's size in memory.
# Listing pages contain hundreds of bands each, so their limit per task is lower.
PAGES_PER_TASK = {site.LISTING: 500, site.DISCOGRAPHY: 10_000, site.ALBUM: 10_000}


def minute_digests(responses: DataFrame) -> DataFrame:
    """Compute ``(minute, digest)``, independent of the log's row order and file layout.

    Hashes are summed because duplicate rows would cancel out under XOR.
    """
    digest = F.sum(xxhash64(*ATTEMPT_KEY).cast("decimal(20, 0)")).cast("string")
    return responses.groupBy(_fetch_minute()).agg(digest.alias("digest"))


def get_distinct_attempts(
    responses: DataFrame, minutes: DataFrame | None = None
) -> DataFrame:
    """Return ``(url, attempt, status, fetched_at)`` per attempt, within ``minutes`` if given."""
    attempts = responses.select(*ATTEMPT_KEY, "status", "fetched_at", _fetch_minute())
    if minutes is not None:
        attempts = filter_by_keys(attempts, minutes, ["minute"])
    return attempts.groupBy(*ATTEMPT_KEY).agg(
        F.max("status").alias("status"), F.max("fetched_at").alias("fetched_at")
    )


@dataclass(frozen=True)
class Arrivals:
    """New (``unseen``) attempts, their ``count``, the number ``compared``, and updated digests."""

    unseen: DataFrame
    count: int
    compared: int
    digests: DataFrame

    @classmethod
    def since(cls, extracts: Snapshot, responses: DataFrame) -> "Arrivals":
        """Find attempts not yet ingested. A minute with no stored digest counts as changed."""
        digests = materialize(minute_digests(responses))
        if not extracts.paths("attempts"):
            candidates, new_count = materialize_and_count(
                get_distinct_attempts(responses)
            )
            return cls(candidates, new_count, new_count, digests)
        changed_minutes = materialize(digests.subtract(extracts.read("minute_digests")))
        candidates, compared_count = materialize_and_count(
            get_distinct_attempts(responses, changed_minutes)
        )
        if not compared_count:
            return cls(candidates, 0, 0, digests)
        existing = filter_by_keys(extracts.read("attempts"), candidates, ATTEMPT_KEY)
        new_attempts, new_count = materialize_and_count(
            candidates.join(existing, ATTEMPT_KEY, "left_anti")
        )
        return cls(new_attempts, new_count, compared_count, digests)


class ResponseBatch:
    """A crawl round's view of the response log.

    The constructor appends ``arrivals`` to the draft's attempt history, exposed as ``record``.

    A *page* is one row per URL, with its ``attempts`` and ``new_attempts`` counts and the
    ``attempt`` and ``fetched_at`` of its latest successful response. It is ``changed`` if that
    response is new. It is ``touched`` if it has a new attempt or was previously missing. It is
    ``due`` if it changed, was attempted for the first time or was previously missing. On a full
    refresh (``afresh``), every page is both touched and due.
    """

    def __init__(
        self,
        responses: DataFrame,
        arrivals: Arrivals,
        draft: Draft,
        round_number: int,
        afresh: bool,
    ):
        self._successes = responses.filter(is_successful())
        self._draft = draft
        self._number, self._afresh = round_number, afresh
        self.parsed = dict.fromkeys(site.PAGE_KINDS, 0)
        new_attempts = arrivals.unseen.withColumn("round_number", lit(round_number))
        run_concurrently(
            draft.store.spark,
            lambda: draft.append("attempts", new_attempts),
            lambda: draft.replace("minute_digests", arrivals.digests),
        )
        self.record = draft.read("attempts")
        self._missed = draft.read("missing_pages")
        draft.clear("missing_pages")

        urls = new_attempts.select("url").union(self._missed)
        self.touched = materialize(
            self._by_page(self.record) if afresh else self.pages(urls)
        )
        self.due = self.touched.filter("due")

    def pages(self, urls: DataFrame) -> DataFrame:
        """Return the page row for each attempted URL in ``urls``, without shuffling other URLs."""
        if self._afresh:
            return filter_by_keys(self.touched, urls, ["url"])
        return self._by_page(filter_by_keys(self.record, urls, ["url"]))

    def pages_including(self, urls: DataFrame) -> DataFrame:
        """Return ``pages(urls)``, or all pages if they are already materialized.

        Intended for joins that filter out the extra pages.
        """
        return self.touched if self._afresh else self.pages(urls)

    def parse(
        self, kind: site.PageKind, requested_pages: DataFrame, **columns: Column
    ) -> DataFrame:
        """Parse the ``body`` of each requested page once, returning ``(url, attempt, *columns)``.

        ``requested_pages`` contains page rows. A page whose successful response is no longer in
        the log is recorded as missing: it counts as not landed and is due again in the next round.
        """
        fetched_micros = unix_micros("fetched_at")
        fetched_pages, (expected_count, min_micros, max_micros) = (
            materialize_and_aggregate(
                requested_pages.filter(isnotnull("attempt")).select(
                    "url", "attempt", "fetched_at"
                ),
                struct(F.count("*"), F.min(fetched_micros), F.max(fetched_micros)),
            )
        )
        bounds = (
            timestamp_micros(lit(micros or 0)) for micros in (min_micros, max_micros)
        )
        candidates = self._successes.filter(
            col("fetched_at").between(*bounds) | isnull("fetched_at")
        )
        parallelism = requested_pages.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(expected_count / PAGES_PER_TASK[kind]),
            min(expected_count, parallelism),
            1,
        )
        bodies = filter_and_deduplicate(
            candidates, fetched_pages, ATTEMPT_KEY, num_partitions
        )
        parsed, parsed_count = materialize_and_count(
            bodies.withColumns(columns).select("url", "attempt", *columns)
        )
        if parsed_count < expected_count:
            self._draft.append(
                "missing_pages", fetched_pages.join(parsed, "url", "left_anti")
            )
        self.parsed[kind] += parsed_count
        return parsed

    def progress(self, urls: DataFrame) -> DataFrame:
        """Return ``(url, attempts, landed)`` for at least the attempted ``urls``.

        Call this only after all parsing is complete.
        """
        missing = (
            self._draft.read("missing_pages")
            .distinct()
            .withColumn("missing", lit(True))
        )
        is_landed = isnotnull("attempt") & isnull("missing")
        attempted_pages = self.pages_including(urls).join(missing, "url", "left")
        return attempted_pages.select("url", "attempts", is_landed.alias("landed"))

    def _by_page(self, attempts: DataFrame) -> DataFrame:
        is_new = col("round_number") == self._number
        successful_attempt = when(is_successful(), col("attempt"))
        is_new_url = col("attempts") == col("new_attempts")
        is_due = col("changed") | is_new_url | isnotnull("missed") | self._afresh
        return (
            attempts.groupBy("url")
            .agg(
                F.count("*").alias("attempts"),
                count_if(is_new).alias("new_attempts"),
                F.max(successful_attempt).alias("attempt"),
                max_by("fetched_at", successful_attempt).alias("fetched_at"),
                max_by(is_new, successful_attempt).eqNullSafe(True).alias("changed"),
            )
            .join(
                self._missed.distinct().withColumn("missed", lit(True)), "url", "left"
            )
            .withColumn("due", is_due)
            .drop("missed")
        )


def _fetch_minute() -> Column:
    return zeroifnull(floor(unix_seconds("fetched_at") / 60)).alias("minute")
