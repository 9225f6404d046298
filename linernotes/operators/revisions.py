"""Merge-on-read state for iterative jobs that update a few rows of a large table per iteration."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from linernotes.operators.joins import (
    fits_broadcast,
    disable_broadcast,
    bloom_filter_by_keys,
)
from linernotes.sources.scratch import (
    materialize,
    materialize_and_count,
    drop_materialized,
    union_materialized,
)

MAX_PARTS = 16

_REVISION_COLUMN = "_revision"


class MergeOnReadTable:
    """A table with one row per non-null ``key``, stored as a base plus deltas of updated rows.

    Each update scans the table, but shuffles and writes only the affected rows. Deltas are
    compacted into the base once they hold as many rows as it does. A table small enough to
    broadcast is rewritten on every update, which takes fewer jobs. All parts are stored in the
    shared scratch directory.
    """

    def __init__(self, rows: DataFrame, key: str, max_parts: int = MAX_PARTS):
        self._key = key
        self._columns = rows.columns
        self._max_parts = max_parts
        self._revision = 0
        base, size = materialize_and_count(self._stamped(rows))
        self._parts = [base]
        self._small = fits_broadcast(base)
        self.part_sizes = [size]

    def current(self) -> DataFrame:
        """Return the latest row for each key. The result is valid until the next revision."""
        latest = (
            self._parts[0]
            if self._small
            else self._newest(union_materialized(self._parts))
        )
        return latest.select(*self._columns)

    def last_revision(self) -> DataFrame:
        """Return the rows updated by the latest revision, or all rows before the first update."""
        return (
            self._parts[-1]
            .filter(col(_REVISION_COLUMN) == self._revision)
            .select(*self._columns)
        )

    def revise(
        self, updates: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Join the table to ``updates`` and replace matched rows with the output of ``update_fn``.

        ``updates`` must have at most one row per key. It is read twice, so it should be
        materialized. Neither side is broadcast; at most a Bloom filter of the update keys is.
        """
        self._revision += 1
        if self._small:
            self._rewrite(disable_broadcast(updates), update_fn)
            return
        candidates = self._newest(
            bloom_filter_by_keys(union_materialized(self._parts), updates, [self._key])
        )
        updated = update_fn(candidates.join(disable_broadcast(updates), self._key))
        part, size = materialize_and_count(self._stamped(updated))
        base_size, *delta_sizes = self.part_sizes
        if delta_sizes and sum(delta_sizes) >= base_size:
            self._merge_from(0)
        elif len(delta_sizes) >= self._max_parts:
            # Compact from the first delta that is no larger than all later deltas combined,
            # falling back to the two most recent.
            merge_starts = (
                i
                for i, count in enumerate(delta_sizes[:-1], 1)
                if count <= sum(delta_sizes[i:])
            )
            self._merge_from(next(merge_starts, len(delta_sizes) - 1))
        self._parts.append(part)
        self.part_sizes.append(size)

    def _rewrite(
        self, updates: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        [old_base] = self._parts
        updated = self._stamped(update_fn(old_base.join(updates, self._key)))
        new_base = updated.unionByName(old_base.join(updates, self._key, "left_anti"))
        self._parts = [materialize(new_base.coalesce(len(old_base.inputFiles()) or 1))]
        drop_materialized(old_base)

    def _merge_from(self, start: int) -> None:
        old_parts = self._parts[start:]
        part, size = materialize_and_count(self._newest(union_materialized(old_parts)))
        self._parts[start:], self.part_sizes[start:] = [part], [size]
        drop_materialized(*old_parts)

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self._columns, lit(self._revision).alias(_REVISION_COLUMN))

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_row = max_by(
            struct(*self._columns, _REVISION_COLUMN), _REVISION_COLUMN
        ).alias("row")
        return rows.groupBy(col(self._key).alias("key")).agg(latest_row).select("row.*")
