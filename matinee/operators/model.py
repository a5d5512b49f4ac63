"""Prediction and evaluation for a latent-factor model."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.scores import dot_product
from matinee.operators.joins import flag_matches

TEST_FRACTION = 0.2


class FactorModel(NamedTuple):
    """User factors ``(uid, features)`` and movie factors ``(mid, features)``, whose dot product predicts a score."""

    users: DataFrame
    movies: DataFrame

    def vectors(self) -> DataFrame:
        """Return all factor vectors as ``(kind, id, features)``, where ``kind`` is "user" or "movie"."""
        users = self.users.select(
            F.lit("user").alias("kind"), F.col("uid").alias("id"), "features"
        )
        return users.union(self.movies.select(F.lit("movie"), "mid", "features"))


def scored(ratings: DataFrame) -> DataFrame:
    """Return the ratings usable for training: those with a non-null score. Duplicates are kept."""
    return ratings.filter(F.col("score").isNotNull())


def predict(
    pairs: DataFrame, model: FactorModel, keep_unknown: bool = False
) -> DataFrame:
    """Add the unclipped ``prediction``. Cold-start pairs are dropped, or kept with null if ``keep_unknown``."""
    how = "left" if keep_unknown else "inner"
    with_user_factors = pairs.join(
        model.users.select("uid", F.col("features").alias("_user")), "uid", how
    )
    with_factors = with_user_factors.join(
        model.movies.select("mid", F.col("features").alias("_movie")), "mid", how
    )
    return with_factors.select(
        *pairs.columns, dot_product("_user", "_movie").alias("prediction")
    )


def rmse(prediction: Column) -> Column:
    """Aggregate the root mean squared error against ``score``, ignoring rows where either value is null."""
    return F.sqrt(F.avg(F.pow(F.col("score") - prediction, 2)))


def compute_prediction_error(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return one row with the counts of scored and skipped ratings, and the ``rmse`` over the scored ones."""
    n_scored = F.count(F.col("score") - F.col("prediction"))
    return predict(ratings, model, keep_unknown=True).agg(
        n_scored.alias("n_scored"),
        (F.count("*") - n_scored).alias("n_skipped"),
        rmse(F.col("prediction")).alias("rmse"),
    )


def split_ratings(
    ratings: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = 0
) -> DataFrame:
    """Add a ``split`` column that assigns each (user, movie) pair to "train" or "test".

    The assignment is hash-based, so it is deterministic across row orders and task retries, and duplicate
    ratings cannot leak between the train and test sets.
    """
    uniform_hash = F.pmod(F.xxhash64(F.lit(seed), "uid", "mid"), F.lit(2**32)) / 2**32
    return ratings.withColumn(
        "split", F.when(uniform_hash < test_fraction, "test").otherwise("train")
    )


def count_training_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``(kind, id, n_ratings)`` for the users and movies that training on these ratings would cover."""
    stacked_ids = F.stack(F.lit(2), F.lit("user"), "uid", F.lit("movie"), "mid").alias(
        "kind", "id"
    )
    return (
        scored(ratings)
        .select(stacked_ids)
        .groupBy("kind", "id")
        .agg(F.count("*").alias("n_ratings"))
    )


def compute_model_coverage(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return the ``count_training_ratings`` output, with ``in_model`` flagging ids that already have a vector."""
    return flag_matches(
        count_training_ratings(ratings),
        model.vectors().select("kind", "id"),
        "in_model",
    )
