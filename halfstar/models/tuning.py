"""Hyperparameter tuning for the shrinkage (lambda) and the time bucket widths.

A full grid search takes as many passes over the ratings as a single fit. An item's count and
excess do not depend on lambda, so ratings are joined to those two values and each grid point adds
one aggregate column. Ratings are never replicated or shuffled per grid point.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.aggregates import (
    sql_array,
    rmse,
    row_count,
    regularized_mean_sql,
    sql_double,
)
from halfstar.functions.stars import MAX_RATING, MIN_RATING, clamp
from halfstar.functions.time import DAY
from halfstar.models import additive
from halfstar.models.additive import (
    DEFAULT_LAMBDA,
    FINAL_CONTEXT,
    ITEM_AGE,
    TENURE,
    Effect,
    ItemTotals,
    fit_effect_from_cells,
)
from halfstar.models.ladder import FINAL
from halfstar.models.user_totals import UserTotals
from halfstar.operators.blocks import UserBlocks
from halfstar.operators.elapsed import (
    first_timestamps,
    item_age,
    user_tenure,
    with_elapsed_buckets,
)
from halfstar.operators.grids import complete_grid, cross_join_grid
from halfstar.operators.joins import lookup, union_with_label, union_all
from halfstar.session import shuffle_partitions
from halfstar.sources.scratch import materialize

# Lambda grids as (start, stop, count): 0 to 10 in steps of 0.25, and 4 to 6 in steps of 0.05.
GridSpec = tuple[float, float, int]
WIDE, NARROW = (0.0, 10.0, 41), (4.0, 6.0, 41)
WHOLE_LAMBDAS = tuple(range(11))
BIN_WIDTH_DAYS = (1, 7, 30, 365)

_INTERPOLATION_DEGREE = 16
_RESIDUAL_INPUTS = ("rating", "item_n", "item_excess", "user_n", "user_excess")


def build_grids(**specs: GridSpec) -> dict[str, list[float]]:
    """Expand each named ``(start, stop, count)`` spec into evenly spaced lambdas, inclusive."""
    if any(min(start, stop) < 0 or n < 1 for start, stop, n in specs.values()):
        raise ValueError("a grid needs at least one value, and none below 0")
    return {
        name: [start + (stop - start) * step / max(n - 1, 1) for step in range(int(n))]
        for name, (start, stop, n) in specs.items()
    }


GRIDS = build_grids(wide=WIDE, narrow=NARROW)


@dataclass(frozen=True)
class ShrinkagePath:
    """Regularization path: item and user effects for many lambda values at once.

    Set ``stored_users`` to avoid recomputing :attr:`users` when it is read more than once.
    """

    ratings: DataFrame
    totals: ItemTotals
    item_lams: Sequence[float]
    stored_users: DataFrame | None = None

    @classmethod
    def fit(cls, ratings: DataFrame, item_lams: Sequence[float]) -> "ShrinkagePath":
        return cls(ratings, ItemTotals.of(ratings), sorted(set(item_lams)))

    @cached_property
    def users(self) -> DataFrame:
        """Per-user totals; ``user_excess`` sums ``rating - mu - b_i`` for each of ``item_lams``."""
        if self.stored_users is not None:
            return self.stored_users
        excess = sql_array(
            f"sum(deviation - {_item_effect_sql(lam)})" for lam in self.item_lams
        )
        return (
            UserBlocks(self.ratings, self.totals.n_ratings)
            .lookup(
                [self.totals.table],
                ["user_id", "rating", "ts", "item_n", "item_excess"],
            )
            .withColumn("deviation", self.totals.deviation())
            .groupBy("user_id")
            .agg(
                row_count().alias("user_n"),
                F.min("ts").alias("user_first_ts"),
                excess.alias("user_excess"),
            )
        )

    def judge(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`attach_warm`, but keep only ``rating`` from the input columns.

        Where possible, the rows are co-partitioned by user with the training ratings, so the
        per-user arrays are not shuffled.
        """
        if (user_totals := self._dealt_with(rows)) is None:
            return self.attach_warm(rows).select(*_RESIDUAL_INPUTS, "deviation")
        warm_df = user_totals.attached(_RESIDUAL_INPUTS, only_judged=True)
        return warm_df.withColumn("deviation", self.totals.deviation())

    def attach_both(self, evaluation: DataFrame) -> DataFrame:
        """Like :meth:`attach_in_blocks`, for both the training and the evaluation rows.

        ``role`` is ``fitted`` for training rows and ``judged`` for evaluation rows.
        ``user_first_ts`` is computed separately for each role.
        """
        if (user_totals := self._dealt_with(evaluation, timed=True)) is not None:
            columns = [
                *_RESIDUAL_INPUTS,
                "judged",
                "ts",
                "item_first_ts",
                "user_first_ts",
            ]
            role = F.when(F.col("judged"), "judged").otherwise("fitted")
            derived_columns = {"role": role, "deviation": self.totals.deviation()}
            return user_totals.attached(columns).withColumns(derived_columns)
        is_eval = F.col("role") == "judged"
        eval_first_ts = first_timestamps(evaluation, "user_id").toDF(
            "user_id", "judged_first_ts"
        )
        first_ts = F.when(is_eval, F.col("judged_first_ts")).otherwise(
            F.col("user_first_ts")
        )
        rows = union_with_label("role", fitted=self.ratings, judged=evaluation)
        return (
            replace(
                self, stored_users=self.users.join(eval_first_ts, "user_id", "left")
            )
            .attach_in_blocks(UserBlocks(rows, rows.count()), "role")
            .withColumn("user_first_ts", first_ts)
        )

    def _dealt_with(self, judged: DataFrame, timed: bool = False) -> UserTotals | None:
        """Co-partition the training rows and the ``judged`` evaluation rows into user blocks.

        Returns None if the dataset is too small to partition or a user is too large for a block.
        """
        columns = ["user_id", "item_id", "rating", *["ts"] * timed]
        lams = self.item_lams
        rows = union_all(
            df.select(*columns, F.lit(is_eval).alias("judged"))
            for df, is_eval in ((self.ratings, False), (judged, True))
        )
        items = self.totals.table if timed else self.totals.table.drop("item_first_ts")
        blocks = UserBlocks(rows, self.totals.n_ratings + judged.count(), [items])

        def compute_item_effects(items):
            excess = items["item_excess"].to_numpy()
            n = items["item_n"].to_numpy()
            return (excess / (n + lam) for lam in lams)

        return (
            UserTotals(blocks, self.totals.mu, compute_item_effects)
            if blocks.holds_all_users
            else None
        )

    def attach_warm(self, rows: DataFrame) -> DataFrame:
        """Return the warm rows joined with every column that :meth:`residual` needs.

        Users are joined last so that their arrays are never shuffled along with the rows.
        """
        rows = rows.withColumn("deviation", self.totals.deviation())
        rows = lookup(rows, self.totals.table, "item_id", "inner")
        return lookup(rows, self.users, "user_id", "inner")

    def attach_in_blocks(self, blocks: UserBlocks, *columns: str) -> DataFrame:
        """Like :meth:`attach_warm`, but use a block join suited to a full ratings dataset.

        Only ``rating``, ``ts`` and ``columns`` are kept from the input.
        """
        tables = [self.totals.table, self.users]
        lookup_columns = {name for table in tables for name in table.columns} - {
            "item_id",
            "user_id",
        }
        rows = blocks.lookup(tables, {"rating", "ts", *columns, *lookup_columns})
        warm_df = rows.filter("item_n IS NOT NULL AND user_n IS NOT NULL")
        return warm_df.withColumn("deviation", self.totals.deviation())

    def residual(self, item_lam: float, user_lam: float) -> str:
        """Return the SQL expression for ``rating - mu - b_i - b_u`` at the given lambdas."""
        lam_index = self.item_lams.index(item_lam)
        user_effect = regularized_mean_sql(
            f"user_excess[{lam_index}]", "user_n", user_lam
        )
        return f"deviation - {_item_effect_sql(item_lam)} - {user_effect}"


def tuning_curves(
    fitting: DataFrame,
    evaluation: DataFrame,
    grids: Mapping[str, Sequence[float]] = GRIDS,
) -> DataFrame:
    """Return ``(grid, grid_pos, lam, n_scored, rmse, is_best)`` for every point of every grid.

    At each ``lam`` the four final effects are fitted, and ``mu + b_i + b_u + b_d`` is scored
    without clamping. Rows whose tenure bucket is missing from the training set are not scored.
    """
    path = ShrinkagePath.fit(fitting, [lam for grid in grids.values() for lam in grid])
    cells = _aggregate_residuals(path, evaluation)
    is_eval = F.col("role") == "judged"
    effects = fit_effect_from_cells(
        cells.filter(~is_eval), TENURE, F.col("lam"), variant=["lam"]
    )

    # b_d is constant within a cell, so sum((r - b_d)^2) = sum(r^2) - 2 b_d sum(r) + n b_d^2.
    b_d = F.col("b_d")
    n = F.col("n")
    total = F.col("total")
    is_squared = F.col("power") == 2
    squared_error = F.sum(
        F.when(is_squared, total).otherwise(b_d * (n * b_d - 2 * total))
    )
    n_scored = F.sum(F.when(is_squared, n))
    errors = (
        cells.filter(is_eval)
        .join(effects.drop("n"), ["lam", "user_tenure"])
        .groupBy("lam")
        .agg(
            n_scored.alias("n_scored"),
            F.sqrt(F.abs(squared_error) / n_scored).alias("rmse"),
        )
    )
    return _complete_grid_errors(errors, grids, counts=["n_scored"])


def final_curves(
    fitting: DataFrame,
    evaluation: DataFrame,
    grids: Mapping[str, Sequence[float]] = GRIDS,
) -> DataFrame:
    """Like :func:`tuning_curves`, but score the clamped four-effect prediction used in serving.

    The result also has ``n_rows``. Clamped errors cannot be pre-aggregated by cell, so each
    bucket's effects for the whole grid are joined to the warm rows of ``evaluation`` as an array.
    """
    all_lams = [lam for grid in grids.values() for lam in grid]
    path, eval_df = attach_grid(fitting, evaluation, all_lams, FINAL_CONTEXT)
    lams = path.item_lams
    lam = sql_array(map(sql_double, lams))[F.col("slot")]

    def squared_error_sql(slot: int) -> str:
        unclamped = f"rating - ({path.residual(lams[slot], lams[slot])}) + b_f[{slot}] + b_d[{slot}]"
        return f"sum(pow(least(greatest({unclamped}, {MIN_RATING}D), {MAX_RATING}D) - rating, 2))"

    squared_errors = F.posexplode(sql_array(map(squared_error_sql, range(len(lams)))))
    errors = (
        eval_df.groupBy(F.expr("b_f IS NOT NULL AND b_d IS NOT NULL AS scored"))
        .agg(row_count().alias("n"), squared_errors.alias("slot", "total"))
        .groupBy(lam.alias("lam"))
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(n) FILTER (WHERE scored) AS n_scored"),
            F.expr("sqrt(sum(total / n) FILTER (WHERE scored)) AS rmse"),
        )
    )
    return _complete_grid_errors(errors, grids, counts=["n_rows", "n_scored"])


def attach_grid(
    fitting: DataFrame,
    evaluation: DataFrame,
    grid: Sequence[float],
    effects: Sequence[Effect],
) -> tuple[ShrinkagePath, DataFrame]:
    """Fit a shrinkage path and return it together with the warm evaluation rows.

    Each elapsed-time effect is joined to the rows as an array with one element per lambda.
    """
    path = ShrinkagePath.fit(fitting, grid)
    path, lams = replace(path, stored_users=materialize(path.users)), path.item_lams
    lam = sql_array(map(sql_double, lams))[F.col("slot")]
    totals = sql_array(f"sum({path.residual(lam, lam)})" for lam in lams)
    cells = materialize(
        path.attach_in_blocks(UserBlocks(fitting, path.totals.n_ratings))
        .groupBy(item_age().alias(ITEM_AGE.key), user_tenure().alias(TENURE.key))
        .agg(row_count().alias("n"), F.posexplode(totals).alias("slot", "total"))
    )
    eval_df = path.attach_warm(with_elapsed_buckets(evaluation))
    for effect in effects:
        effect_array = F.sort_array(F.collect_list(F.struct("slot", effect.name)))[
            effect.name
        ]
        buckets = fit_effect_from_cells(cells, effect, lam, variant=["slot"]).groupBy(
            effect.key
        )
        eval_df = lookup(
            eval_df, buckets.agg(effect_array.alias(effect.name)), effect.key
        )
    return path, eval_df


def _complete_grid_errors(
    errors: DataFrame, grids: Mapping[str, Sequence[float]], counts: Sequence[str]
) -> DataFrame:
    points = [
        {"grid": name, "grid_pos": position, "lam": float(lam)}
        for name, grid in grids.items()
        for position, lam in enumerate(grid)
    ]
    return mark_best(
        complete_grid(errors, points, counts), ["grid_pos"], within=["grid"]
    )


def mark_best(
    errors: DataFrame, tie_break: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_best``, true for the row with the lowest non-null ``rmse`` in each group."""
    window = Window.partitionBy(*within).orderBy(F.asc_nulls_last("rmse"), *tie_break)
    return errors.withColumn(
        "is_best", (F.row_number().over(window) == 1) & F.isnotnull("rmse")
    )


def chosen_lambda(curves: DataFrame, grid: str = "narrow") -> float:
    """Return the best lambda in ``grid``, or the default if no rows could be scored."""
    best = curves.filter(F.col("is_best") & (F.col("grid") == grid)).first()
    return best["lam"] if best else DEFAULT_LAMBDA


def lambda_pair_errors(
    fitting: DataFrame, evaluation: DataFrame, pairs: Sequence[tuple[float, float]]
) -> DataFrame:
    """Evaluate unclamped ``mu + b_i + b_u`` on the warm rows for each (item, user) lambda pair.

    Returns ``(lam_item, lam_user, n_rows, rmse)``.
    """
    path = ShrinkagePath.fit(fitting, [item_lam for item_lam, _ in pairs])
    squared_errors = sql_array(f"sum(pow({path.residual(*pair)}, 2))" for pair in pairs)
    sums = path.judge(evaluation).agg(
        row_count().alias("n_rows"), squared_errors.alias("squared_errors")
    )
    points = [
        {"lam_item": item_lam, "lam_user": user_lam, "slot": slot}
        for slot, (item_lam, user_lam) in enumerate(pairs)
    ]
    error = F.sqrt(F.col("squared_errors")[F.col("slot")] / F.col("n_rows"))
    return cross_join_grid(sums, points).select(
        "lam_item", "lam_user", "n_rows", error.alias("rmse")
    )


def find_best_lambda(
    fitting: DataFrame, evaluation: DataFrame, max_lam: float = 10.0
) -> DataFrame:
    """Return one row ``(n_rows, lam, rmse)`` for the best lambda between 0 and ``max_lam``.

    The squared error is a rational function of ``lam`` whose poles all lie at or below -1, so it
    is very smooth in ``log(1 + lam)``. Chebyshev interpolation on one small grid reproduces it
    almost to machine precision and gives the global minimum, where the actual error is measured.
    """
    domain = (0.0, np.log1p(max_lam))
    nodes = (
        (np.polynomial.chebyshev.chebpts2(_INTERPOLATION_DEGREE + 1) + 1)
        / 2
        * domain[1]
    )
    lams = np.expm1(nodes).tolist()
    curve = lambda_pair_errors(fitting, evaluation, list(zip(lams, lams))).collect()

    lam = 0.0
    if curve[0]["n_rows"]:
        log_lams = np.log1p([row["lam_item"] for row in curve])
        mse_values = [row["rmse"] ** 2 for row in curve]
        polynomial = Chebyshev.fit(log_lams, mse_values, _INTERPOLATION_DEGREE, domain)
        candidates = np.append(polynomial.deriv().roots().real.clip(*domain), domain)
        lam = min(float(np.expm1(candidates[polynomial(candidates).argmin()])), max_lam)
    errors = lambda_pair_errors(fitting, evaluation, [(lam, lam)])
    return errors.select(
        "n_rows", F.when(F.col("n_rows") > 0, lam).alias("lam"), "rmse"
    )


def bin_width_errors(
    fitting: DataFrame,
    evaluation: DataFrame,
    days: Sequence[int] = BIN_WIDTH_DAYS,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Evaluate the final model for each pair of item age and user tenure bin widths.

    Returns ``(age_days, tenure_days, n_rows, n_unseen, rmse)``. Item and user effects do not depend
    on the widths and are fitted once. Training ratings are pre-aggregated into cells fine enough
    for every width, and only those cells are replicated per pair. An unseen bucket contributes 0
    and is counted in ``n_unseen``.
    """
    model = additive.fit(fitting, lam=lam)
    pairs = [
        {"age_days": age, "tenure_days": tenure} for age, tenure in product(days, days)
    ]
    width_columns = list(pairs[0])
    buckets = {f"age_{width}": item_age(width * DAY) for width in days}
    buckets |= {f"tenure_{width}": user_tenure(width * DAY) for width in days}

    def cross_join_widths(rows: DataFrame) -> DataFrame:
        def select_bucket(prefix: str) -> Column:
            width = F.col(f"{prefix}_days")
            return F.coalesce(
                *[F.when(width == n, F.col(f"{prefix}_{n}")) for n in days]
            )

        return cross_join_grid(rows, pairs).withColumns(
            {"item_age": select_bucket("age"), "user_tenure": select_bucket("tenure")}
        )

    fine_cells = (
        model.residuals(fitting)
        .withColumns(buckets)
        .groupBy(*buckets)
        .agg(row_count().alias("n"), F.sum("residual").alias("total"))
    )
    cells = materialize(
        cross_join_widths(fine_cells)
        .groupBy(*width_columns, "item_age", "user_tenure")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )

    warm_df = model.warm(evaluation)
    eval_df = cross_join_widths(
        model.anchored_on(warm_df).attach(warm_df).withColumns(buckets)
    )
    for effect in (ITEM_AGE, TENURE):
        effect_df = materialize(
            fit_effect_from_cells(cells, effect, model.lam, width_columns).drop("n")
        )
        eval_df = lookup(eval_df, effect_df, [*width_columns, effect.key])
    errors = eval_df.groupBy(*width_columns).agg(
        row_count().alias("n_rows"),
        F.count_if(F.isnull(ITEM_AGE.name) | F.isnull(TENURE.name)).alias("n_unseen"),
        rmse(clamp(model.prediction(FINAL.terms, fallback=True))).alias("rmse"),
    )
    return complete_grid(errors, pairs, counts=["n_rows", "n_unseen"])


def _item_effect_sql(lam: float) -> str:
    return regularized_mean_sql("item_excess", "item_n", lam)


def _aggregate_residuals(path: ShrinkagePath, evaluation: DataFrame) -> DataFrame:
    """Sum residuals raised to ``power`` into ``total``, by ``role``, ``lam`` and time buckets.

    Training rows produce plain sums; evaluation rows also produce sums of squares. Both share one
    pass, because the per-user arrays would be by far the largest data to shuffle.
    """
    is_eval = F.col("role") == "judged"
    totals = sql_array(
        f"sum(pow({path.residual(lam, lam)}, power))" for lam in path.item_lams
    )
    cells = materialize(
        path.attach_both(evaluation)
        .withColumns(
            {"item_age": F.when(~is_eval, item_age()), "user_tenure": user_tenure()}
        )
        .withColumn(
            "power", F.explode(F.when(is_eval, F.lit([1, 2])).otherwise(F.lit([1])))
        )
        .groupBy("role", "power", "item_age", "user_tenure")
        .agg(row_count().alias("n"), totals.alias("totals"))
    )
    # b_f needs cells co-located by item age. Shuffle them before exploding to one row per lambda.
    cells = cells.repartition(shuffle_partitions(cells.sparkSession), "item_age")
    per_lam = cells.select("*", F.posexplode("totals").alias("slot", "total")).drop(
        "totals"
    )
    return per_lam.withColumn(
        "lam", sql_array(map(sql_double, path.item_lams))[F.col("slot")]
    )
