"""Offline evaluation of recommendation shelves against the movies that users later liked."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.blending import SHELF_LENGTH
from matinee.operators.joins import flag_matches, join_skewed, anti_join
from matinee.operators.live import LIKE_THRESHOLD
from matinee.operators.ratings import RATING_KEY, summarize_events
from matinee.sources.scratch import materialize


def find_new_likes(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the ``(uid, mid)`` pairs with no prior rating whose latest event scores above ``LIKE_THRESHOLD``."""
    liked = summarize_events(events).filter(F.col("score") > LIKE_THRESHOLD)
    return anti_join(liked.select(*RATING_KEY), ratings.select(*RATING_KEY))


def compute_shelf_accuracy(
    accounts: DataFrame,
    shelf_columns: dict[str, str],
    likes: DataFrame,
    k: int = SHELF_LENGTH,
) -> DataFrame:
    """Compute n_accounts, n_hits, n_movies and the mean precision, recall and NDCG at ``k`` for each shelf.

    ``accounts`` has a ``uid`` and one array column of movie ids per shelf; ``shelf_columns`` maps shelf names to those
    columns. Every account with at least one like is evaluated, even if its shelf is empty. If there are no such
    accounts, the means are null.
    """
    likes = materialize(likes)
    eval_accounts = materialize(
        join_skewed(
            accounts, likes.groupBy("uid").agg(F.count("*").alias("n_likes")), "uid"
        )
    )
    n_accounts = F.lit(eval_accounts.count()).cast("bigint")
    aliased_columns = [
        F.col(column).alias(name) for name, column in shelf_columns.items()
    ]
    shelf_lists = eval_accounts.unpivot(
        ["uid", "n_likes"], aliased_columns, "shelf", "mids"
    )
    entries = flag_matches(
        shelf_lists.select("*", F.posexplode("mids").alias("above", "mid")),
        likes,
        "hit",
    )

    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(position + 2) for position in range(k)))
    )
    ideal_dcg = F.element_at(ideal_dcgs, F.least("n_likes", F.lit(k)).cast("int"))
    hit = F.col("hit").cast("bigint")
    metric_terms = {
        "mean_precision": hit / k,
        "mean_recall": hit / F.col("n_likes"),
        "mean_ndcg": hit / F.log2(F.col("above") + 2) / ideal_dcg,
    }
    totals = entries.groupBy("shelf").agg(
        F.sum(hit).alias("n_hits"),
        F.count_distinct("mid").alias("n_movies"),
        *(F.sum(term).alias(name) for name, term in metric_terms.items()),
    )
    shelf_names = accounts.sparkSession.range(1).select(
        F.explode(F.lit(list(shelf_columns))).alias("shelf")
    )
    report = (
        shelf_names.withColumn("n_accounts", n_accounts)
        .join(totals, "shelf", "left")
        .fillna(0)
    )
    return report.withColumns(
        {name: F.try_divide(name, "n_accounts") for name in metric_terms}
    )
