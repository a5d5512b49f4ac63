"""Data quality checks for the stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import flag_matches

MIN_SCORE, MAX_SCORE = 0.5, 5.0


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _summarise_faults(
    table_name: str, keys: DataFrame, faults: dict[str, Column]
) -> DataFrame:
    """Aggregate per-key fault counts into one row per fault type."""
    totals = keys.agg(
        _sum_or_zero("n_rows").alias("n_rows"),
        *(_sum_or_zero(count).alias(name) for name, count in faults.items())
    )
    unpivoted = totals.unpivot("n_rows", list(faults), "fault", "n_bad")
    return unpivoted.select(
        F.lit(table_name).alias("table_name"), "fault", "n_bad", "n_rows"
    )


def build_integrity_report(
    ratings: DataFrame, tags: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Return ``(table_name, fault, n_bad, n_rows)`` for each constraint that the stores do not enforce.

    Ratings and tags are each scanned once and aggregated to one row per user and movie before any join.
    """
    n_rows, score = F.col("n_rows"), F.col("score")

    def count_faults_per_pair(
        df: DataFrame, checks: dict[str, Column]
    ) -> tuple[DataFrame, dict[str, Column]]:
        checks = checks | {"null_ts": F.col("ts").isNull()}
        pair_counts = df.groupBy("uid", "mid").agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(check).alias(name) for name, check in checks.items())
        )
        pair_counts = flag_matches(pair_counts, users.select("uid"), "known_user")
        pair_counts = flag_matches(pair_counts, movies.select("mid"), "known_movie")
        foreign_key_faults = {
            "unknown_user": F.when(~F.col("known_user"), n_rows),
            "unknown_movie": F.when(~F.col("known_movie"), n_rows),
        }
        return pair_counts, foreign_key_faults | {name: F.col(name) for name in checks}

    rating_counts, rating_faults = count_faults_per_pair(
        ratings,
        {
            "null_score": score.isNull(),
            "score_out_of_range": ~score.between(MIN_SCORE, MAX_SCORE),
        },
    )
    tag_counts, tag_faults = count_faults_per_pair(
        tags, {"missing_tag": F.coalesce("tag", F.lit("")) == ""}
    )
    duplicate_key_faults = {"repeated_key": n_rows - 1}
    reports = [
        _summarise_faults(
            "ratings", rating_counts, rating_faults | duplicate_key_faults
        ),
        _summarise_faults("movie_tags", tag_counts, tag_faults),
        _summarise_faults(
            "app_users",
            users.groupBy("uid").agg(F.count("*").alias("n_rows")),
            duplicate_key_faults,
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def compute_control_totals(ratings: DataFrame, group_col: str) -> DataFrame:
    """Compute counts, score sum and timestamp range per ``group_col``, for reconciling a copy of the ratings."""
    return ratings.groupBy(
        F.lit(group_col).alias("lookup"), F.col(group_col).alias("id")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count("score").alias("n_scored"),
        _sum_or_zero("score").alias("score_sum"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
