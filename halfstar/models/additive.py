"""Additive effect models: ``mu + b_i[item] + b_u[user] + context effects``.

Effects are fitted sequentially, once each, on the residuals of the preceding effects::

    b[key] = sum(residual) / (rows + lam)

With ``lam = 0`` this is the mean residual. A larger ``lam`` shrinks the effects of keys with few
ratings towards 0, because their means are unreliable.

Fitting takes at most three passes over the ratings regardless of the number of effects: one for
items, one for users, and one that pre-aggregates the residuals into the cells from which all
context effects are derived. On large datasets the last two share a single shuffle, unless a user
has too many ratings to fit in one block.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count, regularized_mean
from halfstar.functions.stars import clamp
from halfstar.functions.time import rating_hour, rating_year
from halfstar.models.user_totals import UserTotals
from halfstar.operators.blocks import UserBlocks
from halfstar.operators.elapsed import rebase_first_timestamps, item_age, user_tenure
from halfstar.operators.grids import single_row
from halfstar.operators.joins import materialize_distinct_keys, lookup, union_all
from halfstar.sources.bundles import Bundle
from halfstar.sources.scratch import materialize, materialize_together

DEFAULT_LAMBDA = 4.8


@dataclass(frozen=True)
class Effect:
    """A model term with one value per ``key``.

    A context effect is fitted on the residuals after subtracting the item and user effects and
    those in ``net_of``. A key unseen in training gives a null prediction, unless the effect is
    ``optional``.
    """

    name: str
    key: str
    net_of: tuple["Effect", ...] = ()
    optional: bool = False

    def __post_init__(self):
        for index, earlier in enumerate(self.net_of):
            if earlier.net_of != self.net_of[:index]:
                raise ValueError(
                    f"{earlier.name} must be net of just the effects listed before it"
                )

    @classmethod
    def from_dict(cls, values: Mapping) -> "Effect":
        return cls(**{**values, "net_of": tuple(map(cls.from_dict, values["net_of"]))})


ITEM = Effect("b_i", "item_id")
USER = Effect("b_u", "user_id")
GENRE = Effect("b_g", "genres")
YEAR = Effect("b_y", "rating_year", net_of=(GENRE,), optional=True)
HOUR = Effect("b_h", "rating_hour", net_of=(GENRE,))
ITEM_AGE = Effect("b_f", "item_age")
TENURE = Effect("b_d", "user_tenure", net_of=(ITEM_AGE,))
INDEPENDENT_TENURE = replace(TENURE, net_of=())

FINAL_CONTEXT = (ITEM_AGE, TENURE)

# Keys derived from a row's timestamp. Any other key must be a column of the ratings or the films.
_DERIVED_KEYS = {
    "rating_year": lambda: rating_year(F.col("ts")),
    "rating_hour": lambda: rating_hour(F.col("ts")),
    "item_age": item_age,
    "user_tenure": user_tenure,
}


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model.

    ``items`` has columns ``(item_id, item_n, item_first_ts, b_i)`` and ``users`` has the equivalent
    user columns. ``context`` maps each context effect to a ``(key, n, effect)`` table.
    """

    mu: float | None
    n_ratings: int
    lam: float
    items: DataFrame
    users: DataFrame
    context: Mapping[Effect, DataFrame] = field(default_factory=dict)

    @property
    def effects(self) -> tuple[Effect, ...]:
        return (ITEM, USER, *self.context)

    def attach(self, df: DataFrame) -> DataFrame:
        """Join each effect's key and value onto ``df``. Unseen keys get a null value."""
        for table, key in ((self.users, "user_id"), (self.items, "item_id")):
            df = lookup(df.drop(*set(table.columns) - {key}), table, key)
        return self._with_context(df)

    def attach_stored(self, df: DataFrame) -> DataFrame:
        """Like :meth:`attach`, for potentially large inputs that are cheap to rescan.

        Large inputs are packed and shuffled once by user, which avoids skew from popular items.
        """
        columns = {*df.columns, *self.users.columns, *self.items.columns}
        blocks = UserBlocks(df, df.count())
        return self._with_context(blocks.lookup([self.users, self.items], columns))

    def _with_context(self, df: DataFrame) -> DataFrame:
        df = _with_derived_keys(df, self.context)
        for effect, table in self.context.items():
            df = lookup(df, table.drop("n"), effect.key)
        return df

    def narrowed_to(self, batch_df: DataFrame) -> "AdditiveModel":
        """Return the model pruned to a batch's users and items; the batch scores the same."""
        items = self.items.join(
            materialize_distinct_keys(batch_df, "item_id"), "item_id", "left_semi"
        )
        users = self.users.join(
            materialize_distinct_keys(batch_df, "user_id"), "user_id", "left_semi"
        )
        return replace(self, items=items, users=users)

    def anchored_on(self, df: DataFrame) -> "AdditiveModel":
        """Return the model with item age and user tenure measured from the first ratings in ``df``.

        This is used to score evaluation sets. It makes each prediction depend on the other rows
        being scored, so serving uses the first timestamps from training instead.
        """
        items = rebase_first_timestamps(self.items, df, "item_id")
        return replace(
            self, items=items, users=rebase_first_timestamps(self.users, df, "user_id")
        )

    def warm(self, df: DataFrame) -> DataFrame:
        """Return the rows whose user and item were seen in training, materialised for reuse."""
        flag_cols = {"item_id": "_known_item", "user_id": "_known_user"}
        known_dfs = [
            table.select(key, F.lit(True).alias(flag_col))
            for table, (key, flag_col) in zip(
                (self.items, self.users), flag_cols.items()
            )
        ]
        flagged_df = UserBlocks(df, df.count()).lookup(
            known_dfs, [*df.columns, *flag_cols.values()]
        )
        return materialize(
            flagged_df.filter("_known_item AND _known_user").select(df.columns)
        )

    def attach_warm(self, df: DataFrame) -> DataFrame:
        """Drop cold-start rows from an evaluation set and join the effects onto the rest.

        Item age and user tenure are measured from the first ratings among the remaining rows.
        """
        if any(effect.key in (ITEM_AGE.key, TENURE.key) for effect in self.context):
            warm_df = self.warm(df)
            return self.anchored_on(warm_df).attach_stored(warm_df)
        return self.attach(df).filter(is_warm())

    def prediction(
        self, terms: Sequence[Effect] | None = None, fallback: bool = False
    ) -> Column:
        """Return the unclamped sum of ``mu`` and the attached ``terms`` (default: all effects).

        With ``fallback``, all null terms are treated as 0, not just the optional ones.
        """
        total = F.lit(self.mu).cast("double")
        for effect in self.effects if terms is None else terms:
            value = F.col(effect.name)
            total += (
                F.coalesce(value, F.lit(0.0)) if fallback or effect.optional else value
            )
        return total

    def stars(self, fallback: bool = False) -> Column:
        """Return the prediction from all effects, clamped to the rating scale."""
        return clamp(self.prediction(fallback=fallback))

    def residuals(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`attach` and add ``residual``, the rating minus the unclamped prediction."""
        return self.attach(df).withColumn(
            "residual", F.col("rating") - self.prediction()
        )

    def block_residuals(
        self,
        blocks: UserBlocks,
        columns: Sequence[str],
        tables: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Like :meth:`residuals` for a full ratings dataset, shuffling only the required columns.

        ``columns`` lists the columns to keep from the ratings, the model's tables and any
        additional lookup ``tables``.
        """
        required_cols = {
            "rating",
            ITEM.name,
            USER.name,
            *columns,
            *_key_input_columns(self.context),
        }
        df = self._with_context(
            blocks.lookup([self.users, self.items, *tables], required_cols)
        )
        return df.withColumn("residual", F.col("rating") - self.prediction())

    def serve(self, requests_df: DataFrame) -> DataFrame:
        """Score every request using the available effects, whose count is ``n_effects``."""
        n_effects = sum(
            F.col(effect.name).isNotNull().cast("long") for effect in self.effects
        )
        return self.attach(requests_df).select(
            "request_id",
            "user_id",
            "item_id",
            n_effects.alias("n_effects"),
            self.stars(fallback=True).alias("pred"),
        )

    def effect_table(self, level_type: str) -> DataFrame:
        """Return all effects as ``(effect, level, n, b)``, with keys cast to ``level_type``."""
        tables = {
            ITEM: self.items.withColumnRenamed("item_n", "n"),
            USER: self.users.withColumnRenamed("user_n", "n"),
            **self.context,
        }
        return union_all(
            table.select(
                F.lit(effect.name).alias("effect"),
                F.col(effect.key).cast(level_type).alias("level"),
                "n",
                F.col(effect.name).alias("b"),
            )
            for effect, table in tables.items()
        )

    def levels(self) -> DataFrame:
        """Return :meth:`effect_table` for numeric keys, plus the mean as level 0 of ``mu``."""
        mean_df = single_row(
            self.items.sparkSession, effect="mu", level=0, n=self.n_ratings
        )
        return self.effect_table("long").union(
            mean_df.withColumn("b", self.prediction(terms=()))
        )

    def to_bundle(self) -> Bundle:
        parameters = {"mu": self.mu, "n_ratings": self.n_ratings, "lam": self.lam}
        parameters["context"] = [asdict(effect) for effect in self.context]
        context = {effect.name: table for effect, table in self.context.items()}
        return Bundle(parameters, {"items": self.items, "users": self.users, **context})

    @classmethod
    def from_bundle(cls, bundle: Bundle) -> "AdditiveModel":
        parameters = bundle.parameters
        tables = bundle.tables
        effects = map(Effect.from_dict, parameters["context"])
        context = {effect: tables[effect.name] for effect in effects}
        mu = parameters["mu"]
        n_ratings = parameters["n_ratings"]
        lam = parameters["lam"]
        return cls(mu, n_ratings, lam, tables["items"], tables["users"], context)

    def save(self, path: str) -> None:
        self.to_bundle().save(self.items.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        return cls.from_bundle(Bundle.load(spark, path))


@dataclass(frozen=True)
class ItemTotals:
    """Per-item aggregates from which item effects can be computed for any ``lam``.

    ``table`` has columns ``(item_id, item_n, item_first_ts, item_excess)``, where ``item_excess``
    is the sum of ``rating - mu``. ``mu`` is None if there are no ratings.
    """

    mu: float | None
    n_ratings: int
    table: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> "ItemTotals":
        totals_df = materialize(
            ratings.groupBy("item_id").agg(
                row_count().alias("item_n"),
                F.min("ts").alias("item_first_ts"),
                F.sum("rating").alias("stars"),
            )
        )
        n_ratings, rating_sum = totals_df.agg(F.sum("item_n"), F.sum("stars")).first()
        mu = rating_sum / n_ratings if n_ratings else None
        deviation_sum = F.col("stars") - F.col("item_n") * F.lit(mu).cast("double")
        return cls(
            mu,
            n_ratings or 0,
            totals_df.withColumn("item_excess", deviation_sum).drop("stars"),
        )

    def deviation(self) -> Column:
        """Return each row's deviation from the global mean, ``rating - mu``."""
        return F.col("rating") - F.lit(self.mu).cast("double")

    def effects(self, lam: float = DEFAULT_LAMBDA) -> DataFrame:
        effect = F.col("item_excess") / (F.col("item_n") + float(lam))
        return self.table.withColumn(ITEM.name, effect).drop("item_excess")


def fit(
    ratings: DataFrame,
    context: Sequence[Effect] = (),
    lam: float = DEFAULT_LAMBDA,
    films: DataFrame | None = None,
) -> AdditiveModel:
    """Fit item, user and ``context`` effects on valid ratings.

    ``films`` provides the key for the genre effect: the unsplit ``genres`` string, with null
    treated as its own group.
    """
    if lam < 0:
        raise ValueError(f"lam must not be negative, not {lam}")
    totals = ItemTotals.of(ratings)
    items = totals.effects(lam)
    if films is not None:
        items = materialize(
            items.join(films.select("item_id", "genres"), "item_id", "left")
        )
    blocks = _build_user_blocks(ratings, totals.n_ratings, items, context)
    if blocks.holds_all_users:
        users, context_tables = _fit_in_blocks(blocks, totals.mu, context, lam)
        return AdditiveModel(
            totals.mu, totals.n_ratings, float(lam), items, users, context_tables
        )
    users = materialize(
        blocks.lookup([items], ["user_id", "rating", "ts", ITEM.name])
        .groupBy("user_id")
        .agg(
            row_count().alias("user_n"),
            F.min("ts").alias("user_first_ts"),
            regularized_mean(totals.deviation() - F.col(ITEM.name), lam).alias(
                USER.name
            ),
        )
    )
    model = AdditiveModel(totals.mu, totals.n_ratings, float(lam), items, users)
    if not context:
        return model
    cells_df = materialize(
        _aggregate_cells(
            model.block_residuals(blocks, _key_input_columns(context)), context
        )
    )
    return replace(model, context=_fit_context_effects(cells_df, context, lam))


def fit_item_effects(ratings: DataFrame, lam: float = DEFAULT_LAMBDA) -> AdditiveModel:
    """Fit item effects only. Users are still recorded in the model, each with an effect of 0."""
    totals = ItemTotals.of(ratings)
    users = ratings.groupBy("user_id").agg(row_count(), F.min("ts"), F.lit(0.0))
    users = users.toDF("user_id", "user_n", "user_first_ts", USER.name)
    return AdditiveModel(
        totals.mu, totals.n_ratings, float(lam), totals.effects(lam), users
    )


def load_or_fit(
    path: str,
    ratings: DataFrame,
    context: Sequence[Effect] = (),
    lam: float = DEFAULT_LAMBDA,
) -> AdditiveModel:
    """Load the model at ``path``, fitting and saving it first if it does not exist."""
    if not Bundle.exists(ratings.sparkSession, path):
        fit(ratings, context, lam).save(path)
    return AdditiveModel.load(ratings.sparkSession, path)


def is_warm() -> Column:
    """Check that a row's user and item were both seen in training. Requires attached effects."""
    return F.col(ITEM.name).isNotNull() & F.col(USER.name).isNotNull()


def fit_effect_from_cells(
    cells_df: DataFrame,
    effect: Effect,
    lam: float | Column,
    variant: Sequence[str] = (),
) -> DataFrame:
    """Fit a context effect from pre-aggregated cells with residual count ``n`` and sum ``total``.

    Cells are keyed by the effect's key and the keys of its ``net_of`` effects. The ``variant``
    columns identify independent fits. If ``lam`` is a column, it must be one of them.
    """
    n, total = F.col("n"), F.col("total")
    for earlier in effect.net_of:
        window = Window.partitionBy(*variant, earlier.key)
        earlier_value = F.sum(total).over(window) / (F.sum(n).over(window) + lam)
        cells_df = cells_df.withColumn("total", total - n * earlier_value)
    return cells_df.groupBy(*variant, effect.key).agg(
        F.sum(n).alias("n"), (F.sum(total) / (F.sum(n) + lam)).alias(effect.name)
    )


def _build_user_blocks(
    ratings: DataFrame, n_ratings: int, items: DataFrame, context: Sequence[Effect]
) -> UserBlocks:
    """Build user blocks with only the rating and item columns required for fitting."""
    required_cols = {
        "user_id",
        "item_id",
        "rating",
        "ts",
        ITEM.name,
        *_key_input_columns(context),
    }
    df, items = (
        table.drop(*set(table.columns) - required_cols) for table in (ratings, items)
    )
    return UserBlocks(df.withColumn("judged", F.lit(False)), n_ratings, [items])


def _fit_in_blocks(
    blocks: UserBlocks, mu: float, context: Sequence[Effect], lam: float
) -> tuple[DataFrame, dict[Effect, DataFrame]]:
    """Fit the user and context effect tables with a single shuffle of the ratings."""
    totals = UserTotals(blocks, mu, lambda items: [items["b_i"].to_numpy()])
    user_effect = F.col("user_excess")[0] / (F.col("user_n") + float(lam))
    users = totals.table().withColumn(USER.name, user_effect).drop("user_excess")
    if not context:
        return materialize(users), {}
    df = totals.attached(
        ["rating", ITEM.name, "user_n", "user_excess", *_key_input_columns(context)]
    )
    df = df.withColumn(
        "residual", F.col("rating") - (mu + F.col(ITEM.name) + user_effect)
    )
    users, cells_df = materialize_together(users, _aggregate_cells(df, context))
    return users, _fit_context_effects(cells_df, context, lam)


def _grouping_sets_by_effect(
    effects: Sequence[Effect],
) -> dict[Effect, tuple[str, ...]]:
    """Map each effect to the grouping set of the cells it is fitted from."""
    keys_by_effect = {
        effect: {term.key for term in (effect, *effect.net_of)} for effect in effects
    }
    return {
        effect: tuple(
            sorted(
                max(
                    (keys for keys in keys_by_effect.values() if keys >= required),
                    key=len,
                )
            )
        )
        for effect, required in keys_by_effect.items()
    }


def _aggregate_cells(residuals_df: DataFrame, effects: Sequence[Effect]) -> DataFrame:
    """Aggregate residuals into cells for all context effects in one pass, using grouping sets."""
    grouping_sets = sorted(set(_grouping_sets_by_effect(effects).values()))
    keys = sorted(set().union(*grouping_sets))
    grouping_label = F.concat_ws(
        ",", *[F.when(F.grouping(key) == 0, key) for key in keys]
    )
    return (
        _with_derived_keys(residuals_df, effects)
        .groupingSets(grouping_sets, *keys)
        .agg(
            grouping_label.alias("family"),
            row_count().alias("n"),
            F.sum("residual").alias("total"),
        )
    )


def _fit_context_effects(
    cells_df: DataFrame, effects: Sequence[Effect], lam: float
) -> dict[Effect, DataFrame]:
    return {
        effect: fit_effect_from_cells(
            cells_df.filter(F.col("family") == ",".join(keys)), effect, lam
        )
        for effect, keys in _grouping_sets_by_effect(effects).items()
    }


def _key_input_columns(effects: Sequence[Effect]) -> list[str]:
    """Return the input columns needed to read or derive the effects' keys."""
    keys = {term.key for effect in effects for term in (effect, *effect.net_of)}
    timestamp_cols = (
        ["ts", "item_first_ts", "user_first_ts"] if keys & _DERIVED_KEYS.keys() else []
    )
    return [*sorted(keys - _DERIVED_KEYS.keys()), *timestamp_cols]


def _with_derived_keys(df: DataFrame, effects: Sequence[Effect]) -> DataFrame:
    keys = {term.key for effect in effects for term in (effect, *effect.net_of)}
    return df.withColumns(
        {key: derive() for key, derive in _DERIVED_KEYS.items() if key in keys}
    )
