"""Cold-start effects for unrated films, learned from catalogue metadata."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.aggregates import row_count
from halfstar.functions.catalogue import genre_labels, release_year
from halfstar.functions.stars import clamp
from halfstar.functions.vectors import array_sum
from halfstar.models import additive
from halfstar.models.additive import USER, AdditiveModel
from halfstar.operators.joins import lookup
from halfstar.operators.ridge import fit_label_weights
from halfstar.sources.bundles import Bundle


@dataclass(frozen=True)
class NewItemModel:
    """Predicts an unrated film's effect from its genres and release decade."""

    base: AdditiveModel
    weights: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, films: DataFrame) -> "NewItemModel":
        """Regress each rated film's mean deviation, net of user effects, on its features.

        A film's sample weight saturates with its rating count, so popular films don't dominate.
        """
        base = additive.fit(ratings)
        deviations = (
            lookup(ratings, base.users, "user_id")
            .groupBy("item_id")
            .agg(
                F.avg(F.col("rating") - base.prediction([USER])).alias("target"),
                (row_count() / (row_count() + base.lam)).alias("n"),
            )
        )
        examples = deviations.join(films, "item_id").withColumn(
            "labels", _item_features()
        )
        return cls(base, fit_label_weights(examples, base.lam))

    def predict(self, df: DataFrame, films: DataFrame) -> DataFrame:
        """Return rows for unrated catalogue films, with ``base_pred``, ``item_effect``, ``pred``."""
        unrated = films.join(self.base.items, "item_id", "left_anti")
        features = unrated.select("item_id", F.explode(_item_features()).alias("label"))
        # Sum in sorted order so that identical features give identical floating-point results.
        effect = array_sum(F.sort_array(F.collect_list("weight"))).alias("item_effect")
        effects = lookup(features, self.weights, "label").groupBy("item_id").agg(effect)
        df = lookup(lookup(df, effects, "item_id", "inner"), self.base.users, "user_id")
        baseline = self.base.prediction([USER], fallback=True)
        return df.withColumns(
            {
                "base_pred": clamp(baseline),
                "pred": clamp(baseline + F.col("item_effect")),
            }
        )

    def save(self, path: str) -> None:
        bundle = self.base.to_bundle()
        tables = {**bundle.tables, "weights": self.weights}
        replace(bundle, tables=tables).save(self.weights.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NewItemModel":
        bundle = Bundle.load(spark, path)
        return cls(AdditiveModel.from_bundle(bundle), bundle.tables["weights"])


def _item_features() -> Column:
    """Return a film's feature labels: its genres, its release decade and an intercept.

    Genre names never contain ``|``, so they cannot collide with the other labels.
    """
    decade = F.floor(release_year(F.col("title")) / 10) * 10
    extra_labels = F.array(F.concat_ws("", F.lit("decade|"), decade), F.lit("any|"))
    return F.concat(genre_labels(F.col("genres")), extra_labels)
