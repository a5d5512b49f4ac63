"""DuckDB SQL equivalents of the ``statistics`` plans."""

YEARMONTH = "(year(make_timestamp(ts * 1000000)) * 100 + month(make_timestamp(ts * 1000000)))::INT"

_AVERAGES = "SELECT mid, avg(score) AS avg_score FROM ratings WHERE score IS NOT NULL GROUP BY mid"

SCORED_MOVIES = f"""
SELECT movies.*, coalesce(avg_score, 0) AS avg_score FROM movies LEFT JOIN ({_AVERAGES}) USING (mid)
"""

_MONTHLY_COUNTS = f"""
SELECT {YEARMONTH} AS yearmonth, mid, count(*) AS n_ratings FROM ratings WHERE ts IS NOT NULL GROUP BY ALL
"""

GENRE_MEMBERSHIP = """
SELECT genre, mid
FROM movies
JOIN (
    SELECT unnest(['Action', 'Adventure', 'Animation', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Family',
        'Fantasy', 'Foreign', 'History', 'Horror', 'Music', 'Mystery', 'Romance', 'Science', 'Tv', 'Thriller',
        'War', 'Western']) AS genre
) ON contains(lower(genres), lower(genre))
"""

GENRE_RANKING = f"""
SELECT genre, mid, avg_score, round(avg_score, 6) AS score,
    row_number() OVER (PARTITION BY genre ORDER BY round(avg_score, 6) DESC, mid)::INT AS rank
FROM ({GENRE_MEMBERSHIP}) JOIN ({_AVERAGES}) USING (mid)
"""

GENRE_TOP_MOVIES = f"""
SELECT genre, rank, mid, name, score FROM ({GENRE_RANKING}) JOIN movies USING (mid) WHERE rank <= 10
"""

GENRE_TOP_LISTS = f"""
SELECT genre, list(struct_pack(mid, score) ORDER BY rank) FILTER (rank <= 10) AS recs, count(*) AS n_movies
FROM ({GENRE_RANKING}) GROUP BY genre
"""

STATISTICS_JOB = f"""
SELECT 'count' AS stat, '' AS grp, mid, count(*)::DOUBLE AS value FROM ratings GROUP BY mid
UNION ALL SELECT 'monthly', printf('%06d', yearmonth), mid, n_ratings FROM ({_MONTHLY_COUNTS})
UNION ALL SELECT 'average', '', mid, avg_score FROM ({_AVERAGES})
UNION ALL SELECT 'genre_top', genre, mid, avg_score FROM ({GENRE_RANKING}) WHERE rank <= 10
"""

HOT_MOVIES = f"""
WITH chart AS (
    SELECT *, row_number() OVER (ORDER BY yearmonth DESC, n_ratings DESC, mid)::INT AS rank
    FROM ({_MONTHLY_COUNTS}) QUALIFY rank <= 100
)
SELECT mid, rank, yearmonth, n_ratings, name, genres, avg_score
FROM chart JOIN ({SCORED_MOVIES}) USING (mid)
QUALIFY rank = min(rank) OVER (PARTITION BY mid)
"""

MOST_RATED_MOVIES = f"""
WITH chart AS (
    SELECT mid, count(*) AS n_ratings, row_number() OVER (ORDER BY count(*) DESC, mid)::INT AS rank
    FROM ratings GROUP BY mid QUALIFY rank <= 100
)
SELECT mid, rank, n_ratings, name, genres, avg_score FROM chart JOIN ({SCORED_MOVIES}) USING (mid)
"""

NEWEST_MOVIES = f"""
SELECT mid, row_number() OVER (ORDER BY issue DESC NULLS LAST, mid)::INT AS rank, issue, name, genres, avg_score
FROM ({SCORED_MOVIES}) QUALIFY rank <= 100
"""

RATING_HISTOGRAM = """
SELECT uid, halves / 2 AS stars, count(*) FILTER (floor(score * 2 + 0.5) = halves) AS n
FROM (SELECT uid, score, unnest(range(1, 11)) AS halves FROM ratings)
GROUP BY uid, halves
"""

MONTHLY_COUNTS_REFRESH = f"""
WITH merged AS (
    SELECT mid, ts, false AS added FROM ratings WHERE ts IS NOT NULL
    UNION ALL SELECT mid, min(ts), true FROM rating_events ANTI JOIN ratings USING (uid, mid) GROUP BY uid, mid
)
SELECT {YEARMONTH} AS yearmonth, mid, count(*) AS n_ratings, count(*) FILTER (added) AS n_added
FROM merged GROUP BY ALL
"""

STORE_INTEGRITY_REPORT = """
WITH counted AS (
    SELECT 'ratings' AS table_name, count(*) AS n_rows, MAP {
        'unknown_user': count(*) FILTER (uid NOT IN (SELECT uid FROM app_users)),
        'unknown_movie': count(*) FILTER (mid NOT IN (SELECT mid FROM movies)),
        'null_ts': count(*) - count(ts),
        'null_score': count(*) - count(score),
        'score_out_of_range': count(*) FILTER (score < 0.5 OR score > 5),
        'repeated_key': count(*) - count(DISTINCT (uid, mid))
    } AS faults FROM ratings
    UNION ALL SELECT 'movie_tags', count(*), MAP {
        'unknown_user': count(*) FILTER (uid NOT IN (SELECT uid FROM app_users)),
        'unknown_movie': count(*) FILTER (mid NOT IN (SELECT mid FROM movies)),
        'null_ts': count(*) - count(ts),
        'missing_tag': count(*) FILTER (tag IS NULL OR tag = '')
    } FROM movie_tags
    UNION ALL SELECT 'app_users', count(*), MAP {'repeated_key': count(*) - count(DISTINCT uid)} FROM app_users
)
SELECT table_name, unnest(map_keys(faults)) AS fault, unnest(map_values(faults)) AS n_bad, n_rows FROM counted
"""

EXACT_MONTHLY_AUDIENCE = f"""
WITH dated AS (SELECT {YEARMONTH} AS yearmonth, uid, mid FROM ratings WHERE ts IS NOT NULL)
SELECT yearmonth, count(*) AS n_ratings, count(DISTINCT uid) AS n_users, count(DISTINCT mid) AS n_movies,
    (SELECT count(DISTINCT uid) FROM dated e WHERE e.yearmonth <= d.yearmonth) AS users_so_far,
    (SELECT count(DISTINCT mid) FROM dated e WHERE e.yearmonth <= d.yearmonth) AS movies_so_far
FROM dated d GROUP BY yearmonth
"""
