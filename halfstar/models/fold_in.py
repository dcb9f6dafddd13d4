"""Incremental updates of user effects from new ratings, without refitting the model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.functions.stars import is_valid_rating_row
from halfstar.models.additive import ITEM, AdditiveModel
from halfstar.operators.blocks import UserBlocks
from halfstar.operators.joins import materialize_distinct_keys
from halfstar.sources.outputs import Outputs
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import Table

_COLUMNS = ("user_id", "n_stored", "n_new", "b_u")


@dataclass(frozen=True)
class UserEffects:
    """A persisted ``(user_id, n_stored, n_new, b_u)`` table, with the mean and item effects frozen.

    ``applied`` stores each event's residual keyed by event ID, and user effects are always
    recomputed from it. Updates are therefore idempotent: replaying events or retrying after an
    interruption never double-counts.
    """

    model: AdditiveModel
    table: Table
    applied: Table

    @classmethod
    def open(cls, model: AdditiveModel, outputs: Outputs) -> "UserEffects":
        """Open the user effects table, initialising it from ``model`` if it does not exist."""
        table = outputs.table("user_effects", key=["user_id"])
        if not table.exists():
            users_df = model.users.select(
                "user_id", "user_n", F.lit(0).cast("long"), "b_u"
            )
            table.replace(users_df.toDF(*_COLUMNS))
        return cls(model, table, outputs.table("applied_events", key=["event_id"]))

    def apply(self, events_df: DataFrame) -> None:
        """Upsert the effects of users with valid events. Unseen items have an effect of 0."""
        events_df = materialize(
            events_df.filter(is_valid_rating_row()).dropDuplicates(["event_id"])
        )
        model = self.model.narrowed_to(events_df)
        user_ids = materialize_distinct_keys(events_df, "user_id")
        if self.applied.exists():
            events_df = materialize(
                events_df.join(self.applied.read(user_ids), "event_id", "left_anti")
            )
        residual = F.col("rating") - model.prediction([ITEM], fallback=True)
        required_cols = ["event_id", "user_id", "rating", ITEM.name]
        scored_df = UserBlocks(events_df, events_df.count()).lookup(
            [model.items], required_cols
        )
        self.applied.upsert(
            scored_df.select("event_id", "user_id", residual.alias("residual"))
        )

        stale_users_df = (
            self.applied.read(user_ids)
            .groupBy("user_id")
            .agg(row_count().alias("n_new"), F.sum("residual").alias("total"))
            .join(self.table.read(user_ids), ["user_id", "n_new"], "left_anti")
        )
        users_df = stale_users_df.join(model.users, "user_id", "left").fillna(
            0, ["user_n", "b_u"]
        )
        prior_weight = F.col("user_n") + self.model.lam
        effect = (F.col("b_u") * prior_weight + F.col("total")) / (
            prior_weight + F.col("n_new")
        )
        self.table.upsert(
            users_df.select("user_id", "user_n", "n_new", effect).toDF(*_COLUMNS)
        )
