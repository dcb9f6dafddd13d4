"""Seeded stratified sampling with exact sample sizes.

Each row gets a sample key from the MD5 hash of the seed, the stage and its key columns, and the
rows with the lowest sample keys in each stratum are selected. The sample therefore depends only
on the data, not on row order or partitioning. The cutoff is found with histogram counts, so the
ratings are never sorted or shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stars import MAX_RATING, MIN_RATING
from halfstar.operators.selection import OrderStatistics
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize

SEED = 1
QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))

_DIGEST_DIGITS = 32
_TICKET_DIGITS = 11
_TICKETS = 16**_TICKET_DIGITS


@dataclass(frozen=True)
class Strata:
    """Rating strata bounded by ``cuts``, with row counts in ``sizes``. Upper bounds are inclusive."""

    cuts: list[float]
    sizes: list[int]

    def number(self) -> Column:
        above_cut = ((F.col("rating") > cut).cast("long") for cut in self.cuts)
        return sum(above_cut, F.lit(0).cast("long"))

    def after(self, share: float) -> "Strata":
        """Estimate the strata that remain after removing a sample of fraction ``share``."""
        return Strata(self.cuts, [math.ceil((1 - share) * size) for size in self.sizes])

    def proven_by(self, n_at_cut: Mapping[int, int]) -> bool:
        """Return whether the counts of ratings equal to each cut confirm the cuts as quartiles."""
        ends = list(accumulate(self.sizes))
        rank_ranges = [
            (end - n_at_cut[stratum_id] + 1, end)
            for stratum_id, end in enumerate(ends[:-1])
        ]
        positions = [1 + quartile * (sum(self.sizes) - 1) for quartile in QUARTILES]
        match_counts = [
            sum(first <= position <= last for position in positions)
            for first, last in rank_ranges
        ]
        return (
            sum(match_counts) == len(QUARTILES)
            and all(match_counts)
            and rank_ranges[0][0] > 1
        )


def quartile_strata(rows: DataFrame) -> Strata:
    """Stratify at the distinct, linearly interpolated rating quartiles above the minimum rating."""
    rating_stats = OrderStatistics(
        rows, F.lit(0), F.col("rating"), {0: (MIN_RATING, MAX_RATING)}
    )
    total = rating_stats.size(0)
    if total == 0:
        return Strata([], [])
    positions = [1 + quartile * (total - 1) for quartile in QUARTILES]
    ranks = {1, *map(math.floor, positions), *map(math.ceil, positions)}
    rank_ranges = {
        rank: rank_range
        for (_, rank), rank_range in rating_stats.find(
            (0, rank) for rank in ranks
        ).items()
    }

    cumulative_counts = {}
    for position in positions:
        lower = rank_ranges[math.floor(position)]
        upper = rank_ranges[math.ceil(position)]
        cut = lower.high + float(position % 1) * (upper.high - lower.high)
        if cut > rank_ranges[1].high:
            cumulative_counts[cut] = lower.last if cut < upper.high else upper.last
    ends = [0, *cumulative_counts.values(), total]
    return Strata(
        list(cumulative_counts), [end - start for start, end in pairwise(ends)]
    )


def with_stratified_sample(
    rows: DataFrame,
    share: float,
    stage: str,
    key: Sequence[str] = ("row_key",),
    seed: int = SEED,
) -> DataFrame:
    """Add ``stratum`` and a ``sampled`` flag set on exactly ceil(share * size) rows per stratum.

    ``stage`` salts the hash so that nested samples are independent. Rows with the same ``key``
    have the same sample key; among them, lower ratings are sampled first.
    """
    keyed_df, strata = ticketed_strata(rows, [stage], key, seed)
    is_sampled = sample_condition(keyed_df, strata, share, stage, key, seed).alias(
        "sampled"
    )
    return keyed_df.select(*rows.columns, strata.number().alias("stratum"), is_sampled)


def ticketed_strata(
    rows: DataFrame, stages: Sequence[str], key: Sequence[str], seed: int
) -> tuple[DataFrame, Strata]:
    """Materialize the rows with a sample key for each stage and return them with their strata.

    Materializing also fixes the ``_serial`` IDs that distinguish exact duplicates.
    """
    sample_keys = {
        _sample_key_column(stage): _digest_parts(stage, key, seed)[0]
        for stage in stages
    }
    keyed_df = rows.withColumns(
        {**sample_keys, "_serial": F.monotonically_increasing_id()}
    )
    jobs = partial(materialize, keyed_df), partial(quartile_strata, rows)
    return tuple(run_concurrently(rows.sparkSession, *jobs))


def drop_sampling_columns(keyed_df: DataFrame) -> DataFrame:
    """Drop the columns added by :func:`ticketed_strata`."""
    sample_key_columns = [
        name for name in keyed_df.columns if name.startswith(_sample_key_column(""))
    ]
    return keyed_df.drop(*sample_key_columns, "_serial")


def sample_condition(
    keyed_df: DataFrame,
    strata: Strata,
    share: float,
    stage: str,
    key: Sequence[str],
    seed: int,
) -> Column:
    """Return the filter condition for a sample. ``keyed_df`` must have the stage's sample key."""
    if not (quotas := _stratum_quotas(strata, share)):
        return F.lit(False)
    key_stats = _sample_key_statistics(keyed_df, strata, share, stage)
    return _within_quota(
        keyed_df, strata.number(), _sampling_order(stage, key, seed), quotas, key_stats
    )


def nested_sample_condition(
    keyed_df: DataFrame,
    estimated_strata: Strata,
    share: float,
    stage: str,
    key: Sequence[str],
    seed: int,
) -> tuple[Column, Strata]:
    """Return :func:`sample_condition` and the strata, reusing the estimated cuts if they hold.

    Stratified sampling rarely changes the rating quartiles. The pass that counts the sample keys
    also validates the cuts, and extra passes recompute the quartiles only if validation fails.
    """
    if estimated_strata.cuts:
        key_stats = _sample_key_statistics(keyed_df, estimated_strata, share, stage)
        strata = Strata(
            estimated_strata.cuts,
            list(map(key_stats.size, range(len(estimated_strata.sizes)))),
        )
        if strata.proven_by(key_stats.tallies):
            order_by = _sampling_order(stage, key, seed)
            quotas = _stratum_quotas(strata, share)
            return (
                _within_quota(keyed_df, strata.number(), order_by, quotas, key_stats),
                strata,
            )
    strata = quartile_strata(keyed_df)
    return sample_condition(keyed_df, strata, share, stage, key, seed), strata


def _stratum_quotas(strata: Strata, share: float) -> dict[int, int]:
    """Return the sample size for each non-empty stratum.

    Uses exact fractions because ceil(100 * 0.07) is 8 in floating point.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    exact_share = Fraction(str(share))
    return {
        stratum_id: math.ceil(exact_share * size)
        for stratum_id, size in enumerate(strata.sizes)
        if size
    }


def _sample_key_statistics(
    rows: DataFrame, strata: Strata, share: float, stage: str
) -> OrderStatistics:
    cutoff_ranges = {
        i: _estimate_cutoff_range(share, max(size, 1))
        for i, size in enumerate(strata.sizes)
    }
    sample_key = F.col(_sample_key_column(stage))
    is_at_cut = F.col("rating").isin(strata.cuts)
    return OrderStatistics(
        rows, strata.number(), sample_key, cutoff_ranges, tally=is_at_cut
    )


def _sampling_order(stage: str, key: Sequence[str], seed: int) -> list[Column]:
    _, *tiebreakers = _digest_parts(stage, key, seed)
    return [
        F.col(_sample_key_column(stage)),
        *tiebreakers,
        F.col("rating"),
        F.col("_serial"),
    ]


def _sample_key_column(stage: str) -> str:
    return f"_ticket_{stage}"


def _digest_parts(stage: str, key: Sequence[str], seed: int) -> list[Column]:
    digest = F.md5(F.concat_ws(":", F.lit(f"{seed}:{stage}"), *key))
    return [
        F.conv(F.substring(digest, start + 1, _TICKET_DIGITS), 16, 10).cast("long")
        for start in range(0, _DIGEST_DIGITS, _TICKET_DIGITS)
    ]


def _estimate_cutoff_range(share: float, size: int) -> tuple[int, int]:
    """Estimate the range that contains the largest selected sample key.

    Keys are uniform, so the cutoff is within a few standard deviations of ``share`` of their range.
    """
    margin = 2 / math.sqrt(size)
    return int((share - margin) * _TICKETS), int((share + margin) * _TICKETS)


def _within_quota(
    rows: DataFrame,
    stratum: Column,
    order_by: Sequence[Column],
    quotas: Mapping[int, int],
    key_stats: OrderStatistics,
) -> Column:
    """Return a condition that selects each stratum's first rows in sort order, up to its quota.

    ``key_stats`` describes the first sort key. Later sort keys are evaluated only when a cutoff
    falls among rows tied on the earlier ones.
    """
    sort_key = order_by[0]
    rank_ranges = key_stats.find(quotas.items())
    cutoff = F.coalesce(
        *(
            F.when(stratum == i, rank_range.high)
            for (i, _), rank_range in rank_ranges.items()
        )
    )
    remaining_quotas = {
        i: quota - rank_range.first + 1
        for (i, quota), rank_range in rank_ranges.items()
        if quota < rank_range.last
    }
    if not remaining_quotas:
        return sort_key <= cutoff
    is_tied = stratum.isin(*remaining_quotas) & (sort_key == cutoff)
    rows = rows.filter(is_tied)
    full_ranges = dict.fromkeys(remaining_quotas, (0, _TICKETS))
    key_stats = OrderStatistics(rows, stratum, order_by[1], full_ranges)
    tiebreak_condition = _within_quota(
        rows, stratum, order_by[1:], remaining_quotas, key_stats
    )
    return F.when(is_tied, tiebreak_condition).otherwise(sort_key <= cutoff)
