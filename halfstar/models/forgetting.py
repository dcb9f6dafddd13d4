"""Remove users from a fitted model without refitting it (machine unlearning).

An effect is a sum of residuals divided by a count, so a user's contribution can be subtracted from
both. Only that user's ratings are joined and shuffled. The global mean and the item effects then
match a full refit. Later effects still use the residuals and buckets of the original fit, so the
remaining users' effects do not change.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.models.additive import ITEM, USER, AdditiveModel, Effect
from halfstar.operators.joins import lookup
from halfstar.sources.bundles import Bundle
from halfstar.sources.scratch import materialize

_ORIGINAL_PREFIX = "original_"


@dataclass(frozen=True)
class ForgetfulModel:
    """The ``served`` model and its ``original`` fit, restricted to the levels still served.

    Both share one users table. A user missing from it has already been subtracted, so deletions
    are idempotent and can be split into batches without changing the result.
    """

    served: AdditiveModel
    original: AdditiveModel

    def without(self, user_ids: DataFrame, ratings: DataFrame) -> "ForgetfulModel":
        """Remove the given users, ignoring unknown ids. ``ratings`` is the training data."""
        removed_users = materialize(
            self.served.users.join(user_ids, "user_id", "left_semi")
        )
        if removed_users.isEmpty():
            return self
        history = materialize(lookup(ratings, removed_users, "user_id", "left_semi"))
        _validate_complete_history(history, removed_users)
        removed_rows = materialize(
            replace(self.original, users=removed_users)
            .narrowed_to(history)
            .attach(history)
        )

        served = self._with_fresh_items(removed_rows)
        context = {
            effect: self._less(
                table, removed_rows, effect, "n", self._residual_before(effect)
            )
            for effect, table in served.context.items()
        }
        users = served.users.join(removed_users, "user_id", "left_anti")
        served = replace(served, users=users, context=context)
        return ForgetfulModel(served, _drop_emptied_levels(self.original, served))

    def levels(self) -> DataFrame:
        """Return ``(effect, level, n, n_removed, b)``, counting all rows removed since the fit."""
        fitted = self.original.levels().select(
            "effect", "level", F.col("n").alias("n_fitted")
        )
        joined = self.served.levels().join(fitted, ["effect", "level"])
        return joined.selectExpr(
            "effect", "level", "n", "n_fitted - n AS n_removed", "b"
        )

    def save(self, path: str) -> None:
        """Overwrite both models together. Loading them as a plain model gives the served one."""
        served = self.served.to_bundle()
        original = self.original.to_bundle()
        parameters = served.parameters | {"original": original.parameters}
        tables = {
            _ORIGINAL_PREFIX + name: df
            for name, df in original.tables.items()
            if name != "users"
        }
        Bundle(parameters, served.tables | tables).save(
            self.served.items.sparkSession, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForgetfulModel":
        """Load any saved additive model. If no users were removed, it is also the original."""
        bundle = Bundle.load(spark, path)
        tables = {
            name: bundle.tables.get(_ORIGINAL_PREFIX + name, df)
            for name, df in bundle.tables.items()
        }
        original = Bundle(bundle.parameters.get("original", bundle.parameters), tables)
        return cls(
            AdditiveModel.from_bundle(bundle), AdditiveModel.from_bundle(original)
        )

    def _with_fresh_items(self, removed_rows: DataFrame) -> AdditiveModel:
        """Update the global mean and item effects. The new mean shifts all residuals equally."""
        model = self.served
        deviation = F.col("rating") - self.served.mu
        n_removed, deviation_sum = removed_rows.agg(
            row_count(), F.sum(deviation)
        ).first()
        n_remaining = model.n_ratings - n_removed
        shift = -deviation_sum / n_remaining if n_remaining else 0.0
        items = self._less(model.items, removed_rows, ITEM, "item_n", deviation)
        effect = F.col(ITEM.name) - shift * F.col("item_n") / (
            F.col("item_n") + model.lam
        )
        mu = model.mu + shift if n_remaining else None
        return replace(
            model,
            mu=mu,
            n_ratings=n_remaining,
            items=items.withColumn(ITEM.name, effect),
        )

    def _residual_before(self, effect: Effect) -> Column:
        return F.col("rating") - self.original.prediction([ITEM, USER, *effect.net_of])

    def _less(
        self,
        table: DataFrame,
        removed_rows: DataFrame,
        effect: Effect,
        count_col: str,
        residual: Column,
    ) -> DataFrame:
        """Subtract ``removed_rows`` from an effect table and drop the levels left empty."""
        agg_exprs = row_count().alias("_n"), F.sum(residual).alias("_sum")
        removed_totals = removed_rows.groupBy(effect.key).agg(*agg_exprs)
        n = F.col(count_col)
        n_remaining = F.col(count_col) - F.col("_n")
        lam = self.served.lam
        new_effect = (F.col(effect.name) * (n + lam) - F.col("_sum")) / (
            n_remaining + lam
        )
        remaining = (
            lookup(table, removed_totals, effect.key)
            .fillna(0, ["_n", "_sum"])
            .filter(n_remaining > 0)
        )
        return materialize(
            remaining.withColumns({count_col: n_remaining, effect.name: new_effect})[
                table.columns
            ]
        )


def _validate_complete_history(ratings: DataFrame, users: DataFrame) -> None:
    """Check that each user's rating count and first timestamp match the fitted model.

    Subtracting rows other than those used in training would silently corrupt the model.
    """
    user_stats = ratings.groupBy("user_id").agg(row_count(), F.min("ts"))
    if (
        not users.select("user_id", "user_n", "user_first_ts")
        .subtract(user_stats)
        .isEmpty()
    ):
        raise ValueError(
            "the model was fitted on other ratings of these users; refit it instead"
        )


def _drop_emptied_levels(
    original: AdditiveModel, served: AdditiveModel
) -> AdditiveModel:
    """Drop emptied levels from the original too, as they would leak the removed users' ratings."""
    context = {
        effect: lookup(table, served.context[effect], effect.key, "left_semi")
        for effect, table in original.context.items()
    }
    items = original.items.join(served.items, "item_id", "left_semi")
    return replace(original, items=items, users=served.users, context=context)
