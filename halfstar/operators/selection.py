"""Exact order statistics without sorting.

The k-th smallest value is found by building a histogram and repeatedly refining the bin that
contains it. Each pass is a pre-aggregated count whose size depends on the number of bins, not on
the data volume, and duplicate values add no cost.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count

HISTOGRAM_BINS = 1 << 15


class ValueRange(NamedTuple):
    """A range of values within one group."""

    group: int
    low: float
    high: float


class RankRange(NamedTuple):
    """The ranks ``first`` to ``last`` of a group's rows with values from ``low`` to ``high``."""

    low: float
    high: float
    first: int
    last: int


class OrderStatistics:
    """Order statistics of a numeric ``value`` within each of a few integer-keyed groups.

    ``initial_ranges`` maps each group to the range to search first. A wrong estimate only costs an
    extra pass. The first pass also counts the rows matching ``tally`` per group, in ``tallies``.
    """

    def __init__(
        self,
        rows: DataFrame,
        group: Column,
        value: Column,
        initial_ranges: Mapping[int, tuple[float, float]],
        bins: int = HISTOGRAM_BINS,
        tally: Column | bool = False,
    ):
        columns = {"group": group, "value": value, "tally": F.lit(tally)}
        self._rows = rows.select(
            *(column.alias(name) for name, column in columns.items())
        )
        self._bins = bins
        value_ranges = [
            ValueRange(group_id, *bounds) for group_id, bounds in initial_ranges.items()
        ]
        histograms, self.tallies = self._count(value_ranges, whole_groups=True)
        self._overview = {
            value_range.group: histograms[value_range] for value_range in value_ranges
        }

    def size(self, group: int) -> int:
        return sum(count for _, _, count in self._overview[group])

    def find(
        self, group_ranks: Iterable[tuple[int, int]]
    ) -> dict[tuple[int, int], RankRange]:
        """Map each ``(group, rank)`` to a range whose ``high`` is the value at that 1-based rank.

        ``last`` is the number of rows less than or equal to that value. If it exceeds the rank,
        the range contains exactly the rows tied at the value.
        """
        rank_ranges = {
            (group, rank): _find_rank_range(rank, self._overview[group], 1)
            for group, rank in group_ranks
        }
        while unresolved := {
            (group, rank): ValueRange(group, rank_range.low, rank_range.high)
            for (group, rank), rank_range in rank_ranges.items()
            if rank_range.low < rank_range.high and rank < rank_range.last
        }:
            histograms, _ = self._count(
                sorted(set(unresolved.values())), whole_groups=False
            )
            for (group, rank), value_range in unresolved.items():
                rank_ranges[group, rank] = _find_rank_range(
                    rank, histograms[value_range], rank_ranges[group, rank].first
                )
        return rank_ranges

    def _count(
        self, value_ranges: list[ValueRange], whole_groups: bool
    ) -> tuple[dict[ValueRange, list], Counter]:
        """Return a histogram for each range and the ``tally`` count for each group.

        A histogram lists ``(min, max, count)`` for each non-empty bin, in ascending order.
        """
        value = F.col("value")
        # Add underflow and overflow bins for values outside the range.
        bins_per_range = self._bins + 2
        bin_exprs = []
        for index, (group, low, high) in enumerate(value_ranges):
            condition = F.col("group") == group
            if not whole_groups:
                condition &= value.between(low, high)
            bin_index = F.width_bucket(
                value - low, F.lit(0), F.lit(high - low), self._bins
            )
            bin_exprs.append(F.when(condition, index * bins_per_range + bin_index))
        bin_stats = (
            self._rows.groupBy(F.coalesce(*bin_exprs).alias("place"))
            .agg(F.min(value), F.max(value), row_count(), F.count_if("tally"))
            .dropna(subset="place")
        )
        histograms = {value_range: [] for value_range in value_ranges}
        tallies = Counter()
        for bin_id, *summary, tally_count in sorted(bin_stats.collect()):
            value_range = value_ranges[bin_id // bins_per_range]
            histograms[value_range].append(tuple(summary))
            tallies[value_range.group] += tally_count
        return histograms, tallies


def _find_rank_range(rank: int, histogram: list[tuple], first_rank: int) -> RankRange:
    for low, high, count in histogram:
        if first_rank <= rank < first_rank + count:
            return RankRange(low, high, first_rank, first_rank + count - 1)
        first_rank += count
    raise ValueError(f"the group has no row of rank {rank}")
