"""Compute skew-tolerant running aggregates over each person's events.

As-of joins, trailing counts and next-event lookups all reduce to running aggregates. The cost is linear in
the number of events, whereas a range join would pair each of a person's loans with each of their contacts.

Regular keys need one shuffle and a window function. Events for hot keys are pre-aggregated by sort position
and split into equal-sized ranges, even within a single timestamp. Each range is scanned independently and
combined with the totals of the preceding ranges.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, greatest, least, struct

from loanreach.functions.values import ColumnOrName
from loanreach.operators.numbering import materialize_sorted_ranges
from loanreach.operators.skew import join_lookup, split_by_hot_keys
from loanreach.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A mergeable aggregate: partial results for two sets of events combine into the result for both."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_min(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


@dataclass(frozen=True)
class Timeline:
    """Events keyed by ``rut`` and ordered by the timestamp ``at`` in microseconds. Both must be non-null.

    Without a ``tie`` column, events with the same timestamp are excluded from each other's aggregates. With
    one, it is the tiebreaker, and any event whose results are used must be unique on ``rut``, ``at`` and ``tie``.
    """

    ordinary: DataFrame
    hot: DataFrame | None
    position: tuple[str, ...]

    @classmethod
    def of(
        cls, events: DataFrame, hot_keys: DataFrame | None, tie: str | None = None
    ) -> Self:
        """Build a timeline from events and the result of ``skew.find_hot_keys`` for their source tables."""
        return cls(
            *split_by_hot_keys(events, hot_keys), ("at", tie) if tie else ("at",)
        )

    @property
    def events(self) -> DataFrame:
        """All events, with the columns added so far."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def gather(self) -> Self:
        """Repartition regular-key events by ``rut`` now, so rows and columns derived later aren't shuffled.

        The partition count is pinned to the session's shuffle setting. Otherwise AQE would coalesce partitions
        by their shuffle size, which excludes derived data, and give each task more to sort than intended.
        """
        conf = self.ordinary.sparkSession.conf
        initial_partitions = conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        n_partitions = int(
            initial_partitions or conf.get("spark.sql.shuffle.partitions")
        )
        return replace(self, ordinary=self.ordinary.repartition(n_partitions, "rut"))

    def derive(self, **columns: Column) -> Self:
        """Add columns that depend only on the current row."""
        hot_events = None if self.hot is None else self.hot.withColumns(columns)
        return replace(
            self, ordinary=self.ordinary.withColumns(columns), hot=hot_events
        )

    def before(self, **columns: RunningAggregate) -> Self:
        """Add columns that aggregate the person's earlier events; null if there are no values to aggregate."""
        return self._scan(columns, asc)

    def after(self, **columns: RunningAggregate) -> Self:
        """Add columns that aggregate the person's later events; null if there are no values to aggregate."""
        return self._scan(columns, desc)

    def _scan(
        self, columns: dict[str, RunningAggregate], direction: Callable[[str], Column]
    ) -> Self:
        window = Window.partitionBy("rut").orderBy(
            [direction(name) for name in self.position]
        )
        frame_between = (
            window.rangeBetween if len(self.position) == 1 else window.rowsBetween
        )
        preceding_window = frame_between(Window.unboundedPreceding, -1)
        results = {
            name: agg.aggregate(agg.value).over(preceding_window)
            for name, agg in columns.items()
        }
        hot_events = (
            None
            if self.hot is None
            else self._scan_by_range(materialize(self.hot), columns, direction)
        )
        return replace(
            self, ordinary=self.ordinary.withColumns(results), hot=hot_events
        )

    def _scan_by_range(
        self,
        events: DataFrame,
        columns: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """Run a two-level prefix scan over hot-key events: within each range, and across per-range totals."""

        def build_preceding_window(
            partition_cols: list[str], order_cols: tuple[str, ...]
        ) -> WindowSpec:
            window = Window.partitionBy(partition_cols).orderBy(
                [direction(name) for name in order_cols]
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        position_keys = ["rut", *self.position]
        range_keys = ["rut", "_range"]
        preceding_ranges = build_preceding_window(["rut"], ("_range",))
        preceding_in_range = build_preceding_window(range_keys, self.position)
        named_aggs = columns.items()

        partial_aggs = [
            agg.aggregate(agg.value).alias(name) for name, agg in named_aggs
        ]
        by_position = materialize_sorted_ranges(
            events.groupBy(position_keys).agg(*partial_aggs), position_keys
        )
        by_range = by_position.groupBy(range_keys).agg(
            *[agg.aggregate(name).alias(name) for name, agg in named_aggs]
        )
        range_prefix = struct(
            [
                agg.aggregate(name).over(preceding_ranges).alias(name)
                for name, agg in named_aggs
            ]
        )
        results = [
            agg.combine(
                col("carried")[name], agg.aggregate(name).over(preceding_in_range)
            ).alias(name)
            for name, agg in named_aggs
        ]
        with_prefix = by_position.join(
            by_range.select(*range_keys, range_prefix.alias("carried")), range_keys
        )
        return join_lookup(
            events, with_prefix.select(*position_keys, *results), position_keys
        )
