"""Detect users whose ratings are near-constant or negatively correlated with the consensus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.models.additive import DEFAULT_LAMBDA, ItemTotals
from halfstar.operators.current import USER_ITEM_KEY
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import round_score
from halfstar.sources.scratch import materialize

SUSPECT_VERDICTS = ("flat", "contrary")

_ZERO_SPREAD_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ScreeningConfig:
    """Thresholds for screening users.

    Only users who rated at least ``min_items`` items are screened. ``lam`` regularizes the
    consensus item effect.
    """

    min_items: int = 20
    flat_share: float = 0.75
    lam: float = DEFAULT_LAMBDA

    def verdicts(self, ratings: DataFrame) -> DataFrame:
        """Return ``(user_id, n_ratings, n_items, top_share, agreement, verdict)`` for every user.

        ``top_share`` is the fraction of a user's ratings equal to their most frequent value; at or
        above ``flat_share`` the user is ``flat``. ``agreement`` is the correlation of their ratings
        with the consensus, or null if either is constant; below 0 the user is ``contrary``. Other
        users are ``ok``, or ``too_few`` if they rated fewer than ``min_items`` items. Screening is
        not iterative: each user is compared once against all other users' ratings.
        """
        consensus_df = materialize(self.consensus(ratings))
        stddevs = F.stddev_pop("rating"), F.stddev_pop("consensus")
        correlation = F.covar_pop("rating", "consensus") / (stddevs[0] * stddevs[1])
        agreements = (
            lookup(ratings, consensus_df, USER_ITEM_KEY, "inner")
            .groupBy("user_id")
            .agg(
                F.when(F.least(*stddevs) >= _ZERO_SPREAD_TOLERANCE, correlation).alias(
                    "agreement"
                )
            )
        )
        counts_by_user = ratings.groupBy("user_id", "rating").count().groupBy("user_id")
        user_stats = (
            counts_by_user.agg(
                F.sum("count").alias("n_ratings"), F.max("count").alias("commonest")
            )
            .join(
                consensus_df.groupBy("user_id").agg(row_count().alias("n_items")),
                "user_id",
            )
            .join(agreements, "user_id")
        )
        has_min_items = F.col("n_items") >= self.min_items
        top_share = F.expr("commonest / n_ratings")
        return user_stats.select(
            "user_id",
            "n_ratings",
            "n_items",
            top_share.alias("top_share"),
            F.when(has_min_items, F.col("agreement")).alias("agreement"),
            F.when(~has_min_items, "too_few")
            .when(top_share >= self.flat_share, "flat")
            .when(round_score("agreement") < 0, "contrary")
            .otherwise("ok")
            .alias("verdict"),
        )

    def consensus(self, ratings: DataFrame) -> DataFrame:
        """Return the leave-one-user-out item effect as ``(user_id, item_id, consensus)``.

        Subtracting the user's contribution from the item totals avoids a self-join between users.
        """
        totals = ItemTotals.of(ratings)
        pair_aggs = row_count().alias("n"), F.sum(totals.deviation()).alias("excess")
        n_others = F.col("item_n") - F.col("n")
        effect = (F.col("item_excess") - F.col("excess")) / (n_others + float(self.lam))
        pairs = lookup(
            ratings.groupBy(*USER_ITEM_KEY).agg(*pair_aggs),
            totals.table,
            "item_id",
            "inner",
        )
        return pairs.select(
            *USER_ITEM_KEY,
            F.when(n_others > 0, effect).otherwise(0.0).alias("consensus")
        )


def split_suspect_ratings(
    ratings: DataFrame, verdicts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ratings of non-suspect users, and those of suspect users with a ``verdict``."""
    suspects = materialize(
        verdicts.filter(F.col("verdict").isin(*SUSPECT_VERDICTS))["user_id", "verdict"]
    )
    return tuple(
        lookup(ratings, suspects, "user_id", how) for how in ("left_anti", "inner")
    )
