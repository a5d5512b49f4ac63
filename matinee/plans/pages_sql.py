"""DuckDB SQL equivalents of the ``pages`` plans."""

from matinee.plans.live_sql import STREAM_RECS_JOB
from matinee.plans.maintenance_sql import NEIGHBOUR_ENTRIES
from matinee.plans.model_sql import USER_TOP_RECS
from matinee.plans.search_sql import TEXT_MATCHES
from matinee.plans.statistics_sql import (
    GENRE_RANKING,
    HOT_MOVIES,
    MOST_RATED_MOVIES,
    NEWEST_MOVIES,
    SCORED_MOVIES,
)

# The shared subqueries read the list length from the ``wanted`` CTE, which each top-level query defines.
_LIST_LENGTH = "(SELECT length FROM wanted)"

_BLEND = f"""
WITH seeds AS (
    SELECT uid, first(mid ORDER BY ts DESC, seq DESC) AS seed_mid FROM rating_events GROUP BY uid
    UNION ALL
    SELECT uid, first(mid ORDER BY ts DESC NULLS LAST, mid)
    FROM ratings ANTI JOIN rating_events USING (uid) GROUP BY uid
), entries AS (
    SELECT uid, other_mid AS mid, 'item' AS source, sim * 0.3 AS score, rank AS place
    FROM seeds JOIN ({NEIGHBOUR_ENTRIES}) n ON n.mid = seed_mid
    UNION ALL SELECT uid, mid, 'content', score * 0.3, rank FROM seeds JOIN ({TEXT_MATCHES}) USING (seed_mid)
    UNION ALL SELECT uid, mid, 'stream', score * 0.4, rank FROM ({STREAM_RECS_JOB})
)
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid, source)::INT AS rank,
    mid, source, score
FROM entries WHERE place <= {_LIST_LENGTH} QUALIFY rank <= {_LIST_LENGTH}
"""

_WITH_LENGTH_SIX = "WITH wanted AS (SELECT 6 AS length)"

HYBRID_RECS = f"{_WITH_LENGTH_SIX} FROM ({_BLEND})"

_GENRE_FALLBACK = f"""
SELECT username, uid, rank, genre, mid, score, 'genre' AS source
FROM (SELECT *, nullif(len(pref_genres), 0) AS n FROM app_users)
JOIN ({GENRE_RANKING}) ON genre = split_part(pref_genres[(uid % n + n) % n + 1], ' ', 1)
WHERE rank <= least(10, {_LIST_LENGTH})
"""

COLD_START_RECS = f"""
{_WITH_LENGTH_SIX} SELECT username, rank, genre, mid, score FROM ({_GENRE_FALLBACK})
WHERE uid NOT IN (SELECT uid FROM ratings WHERE score IS NOT NULL)
"""

_SHELF_OF_RECS = f"""
SELECT username, mid, rank, source, score, name, genres, avg_score
FROM (
    SELECT username, mid, rank, source, score FROM app_users JOIN recs USING (uid)
    UNION ALL SELECT username, mid, rank, source, score FROM ({_GENRE_FALLBACK}) ANTI JOIN recs USING (uid)
) JOIN ({SCORED_MOVIES}) USING (mid)
QUALIFY rank = min(rank) OVER (PARTITION BY username, mid)
"""

_GUESS_SHELF = f"WITH recs AS ({_BLEND}) {_SHELF_OF_RECS}"

_WISH_SHELF = f"""
WITH recs AS (SELECT *, 'model' AS source FROM ({USER_TOP_RECS}) WHERE rank <= {_LIST_LENGTH}) {_SHELF_OF_RECS}
"""

GUESS_LIST = f"{_WITH_LENGTH_SIX} FROM ({_GUESS_SHELF})"

WISH_LIST = f"{_WITH_LENGTH_SIX} FROM ({_WISH_SHELF})"

EXPLORE_SHELVES = f"""
WITH wanted AS (SELECT 100 AS length)
SELECT username, 'guess' AS shelf, * EXCLUDE (username) FROM ({_GUESS_SHELF})
UNION ALL SELECT username, 'wish', * EXCLUDE (username) FROM ({_WISH_SHELF})
"""

SIMILAR_MOVIES = f"""
SELECT request_id, m.mid, rank, sim AS score, name, avg_score
FROM page_requests r JOIN ({NEIGHBOUR_ENTRIES}) n ON n.mid = r.mid JOIN ({SCORED_MOVIES}) m ON m.mid = other_mid
WHERE route = 'same' AND rank <= num
"""

HOME_PAGE_FEED = f"""
SELECT username, coalesce(guess, []) AS guess_mids, coalesce(wish, []) AS wish_mids,
    (SELECT coalesce(list(mid ORDER BY rank), []) FROM ({HOT_MOVIES}) WHERE rank <= 6) AS hot_mids,
    (SELECT coalesce(list(mid ORDER BY rank), []) FROM ({MOST_RATED_MOVIES}) WHERE rank <= 6) AS most_rated_mids,
    (SELECT coalesce(list(mid ORDER BY rank), []) FROM ({NEWEST_MOVIES}) WHERE rank <= 6) AS new_mids
FROM app_users
LEFT JOIN (SELECT username, list(mid ORDER BY rank) AS guess FROM ({GUESS_LIST}) GROUP BY ALL) USING (username)
LEFT JOIN (SELECT username, list(mid ORDER BY rank) AS wish FROM ({WISH_LIST}) GROUP BY ALL) USING (username)
"""

HOME_SHELVES_BACKTEST = f"""
WITH likes AS (
    SELECT uid, list(mid) AS liked FROM (
        SELECT uid, mid FROM rating_events ANTI JOIN ratings USING (uid, mid)
        GROUP BY ALL HAVING last(score ORDER BY ts, seq) > 3
    ) GROUP BY uid
), earlier AS (
    WITH rating_events AS (FROM main.rating_events WHERE false) {HOME_PAGE_FEED}
), names AS (
    SELECT unnest(['guess', 'wish', 'hot', 'most_rated', 'newest']) AS shelf, unnest(range(1, 6)) AS number
), judged AS (
    SELECT shelf, liked, [guess_mids, wish_mids, hot_mids, most_rated_mids, new_mids][number] AS mids
    FROM earlier JOIN app_users USING (username) JOIN likes USING (uid), names
), scored AS (
    SELECT *, list_filter(range(1, len(mids) + 1), lambda p: list_contains(liked, mids[p])) AS hits FROM judged
)
SELECT shelf, count(liked) AS n_accounts, coalesce(sum(len(hits)), 0)::BIGINT AS n_hits,
    list_unique(flatten(list(coalesce(mids, []))))::BIGINT AS n_movies,
    avg(len(hits) / 6) AS mean_precision, avg(len(hits) / len(liked)) AS mean_recall,
    avg(coalesce(list_sum(list_transform(hits, lambda p: 1 / log2(p + 1))), 0)
        / list_sum(list_transform(range(1, len(liked[:6]) + 1), lambda p: 1 / log2(p + 1)))) AS mean_ndcg
FROM names LEFT JOIN scored USING (shelf) GROUP BY shelf
"""

MOVIE_DETAIL_PAGES = f"""
SELECT mid, name, avg_score, coalesce(tags, []) AS tags, coalesce(closest, []) AS similar_mids
FROM ({SCORED_MOVIES})
LEFT JOIN (SELECT mid, list(tag ORDER BY tag) AS tags FROM movie_tags WHERE tag IS NOT NULL GROUP BY mid)
    USING (mid)
LEFT JOIN (
    SELECT mid, list(other_mid ORDER BY rank) AS closest FROM ({NEIGHBOUR_ENTRIES})
    WHERE rank <= 6 AND other_mid IN (SELECT mid FROM movies) GROUP BY mid
) USING (mid)
"""
