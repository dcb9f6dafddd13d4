"""A regression model with interactions between user, film, genre and time features."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.stars import clamp
from halfstar.models import genres
from halfstar.models.additive import AdditiveModel
from halfstar.operators.blocks import UserBlocks
from halfstar.operators.elapsed import item_age, user_tenure
from halfstar.operators.regression import fit_quadratic, predict_quadratic
from halfstar.sources.bundles import Bundle
from halfstar.sources.scratch import materialize

_INPUT_COLUMNS = (
    "ts",
    "item_first_ts",
    "user_first_ts",
    "item_n",
    "user_n",
    "labels",
    "tastes",
)


@dataclass(frozen=True)
class FeatureModel:
    """Ridge regression on nine features and all their pairwise products.

    The interaction terms let it learn, for example, to give a genre preference more weight when it
    is based on more ratings.
    """

    base: AdditiveModel
    tastes: DataFrame
    weights: list[float]

    @classmethod
    def fit(
        cls, ratings: DataFrame, films: DataFrame, penalty: float = 1.0
    ) -> "FeatureModel":
        base = genres.fit_with_genre_labels(ratings, films)
        preferences = materialize(genres.user_genre_preferences(base, ratings))
        train = base.block_residuals(
            UserBlocks(ratings, base.n_ratings), _INPUT_COLUMNS, [preferences]
        )
        train = train.withColumn("tastes", genres.lookup_genre_preferences())
        features = _build_features(base, leave_out_own_rating=True)
        target = F.col("rating") - base.prediction(terms=())
        return cls(
            base,
            preferences,
            fit_quadratic(train, list(features.values()), target, penalty),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Return the warm-start rows with the additive ``base_pred`` and this model's ``pred``."""
        features = _build_features(self.base, leave_out_own_rating=False)
        prediction = clamp(self.base.prediction(terms=()) + F.col("deviation"))
        return (
            genres.with_genre_preferences(self.base.attach_warm(df), self.tastes)
            .withColumns(features)
            .withColumn("deviation", predict_quadratic(list(features), self.weights))
            .select(
                *df.columns,
                self.base.stars().alias("base_pred"),
                prediction.alias("pred")
            )
        )

    def save(self, path: str) -> None:
        base = self.base.to_bundle()
        parameters = {**base.parameters, "weights": self.weights}
        tables = {**base.tables, "tastes": self.tastes}
        Bundle(parameters, tables).save(self.tastes.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        bundle = Bundle.load(spark, path)
        base = AdditiveModel.from_bundle(bundle)
        return cls(base, bundle.tables["tastes"], bundle.parameters["weights"])


def _build_features(
    base: AdditiveModel, leave_out_own_rating: bool
) -> dict[str, Column]:
    """Build the feature expressions for rows already joined to the base model's effects.

    In training, each row's own rating is subtracted from every sum that includes it, to prevent
    target leakage. Otherwise the regression would overweight effects based on few ratings, which
    mostly reproduce the target.
    """
    lam = base.lam
    n_excluded = int(leave_out_own_rating)
    own_residual = F.col("residual") if leave_out_own_rating else F.lit(0.0)
    b_i, b_u = F.col("b_i"), F.col("b_u")
    item_weight = F.col("item_n") - n_excluded + lam
    user_weight = F.col("user_n") - n_excluded + lam
    user_correction = own_residual / user_weight

    def genre_preference(n: Column, total: Column) -> Column:
        return (total - own_residual + (n - n_excluded) * user_correction) / (
            n - n_excluded + lam
        )

    return {
        "item_effect": b_i - n_excluded * (own_residual + b_u) / item_weight,
        "user_effect": b_u - user_correction,
        "item_doubt": lam / item_weight,
        "user_doubt": lam / user_weight,
        "taste": genres.mean_over_genres(genre_preference),
        "taste_doubt": genres.mean_over_genres(
            lambda n, _: lam / (n - n_excluded + lam)
        ),
        "log_genres": F.log1p(F.size("labels")),
        "log_item_age": F.log1p(item_age()),
        "user_tenure": user_tenure(),
    }
