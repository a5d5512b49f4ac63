"""DuckDB SQL equivalents of the exact (non-approximate) ``site`` plans."""

from matinee.plans.content_sql import CONTENT_TOP_NEIGHBOURS
from matinee.plans.live_sql import STREAM_RECS_JOB
from matinee.plans.loading_sql import LOAD_RATINGS, MOVIE_LINES
from matinee.plans.maintenance_sql import UPSERT_RATINGS
from matinee.plans.model_sql import MOVIE_SIMILARITY, USER_TOP_RECS
from matinee.plans.statistics_sql import GENRE_RANKING, SCORED_MOVIES, STATISTICS_JOB

NIGHTLY_REFRESH = f"""
WITH movies AS (FROM ({MOVIE_LINES}) QUALIFY line_id = max(line_id) OVER (PARTITION BY mid)),
ratings AS ({LOAD_RATINGS})
SELECT mid, name, coalesce(n, 0) AS n_ratings, avg_score, coalesce(charts, []) AS top_genres,
    n IS NOT NULL AS has_vector, coalesce(closest, []) AS neighbours
FROM ({SCORED_MOVIES})
LEFT JOIN (SELECT mid, count(*) AS n FROM ratings GROUP BY mid) USING (mid)
LEFT JOIN (SELECT mid, list(genre ORDER BY genre) AS charts FROM ({GENRE_RANKING}) WHERE rank <= 10 GROUP BY mid)
    USING (mid)
LEFT JOIN (SELECT mid, list(other_mid ORDER BY rank) AS closest FROM ({CONTENT_TOP_NEIGHBOURS}) GROUP BY mid)
    USING (mid)
"""

LIVE_SITE_JOB = f"""
SELECT uid, n_ratings, n_forwarded, history, coalesce(recs, []) AS recs
FROM (
    SELECT uid, count(*) AS n_forwarded, list(seq ORDER BY ts DESC, seq DESC)[:40] AS history
    FROM rating_events GROUP BY uid
)
JOIN (SELECT uid, count(*) AS n_ratings FROM ({UPSERT_RATINGS}) GROUP BY uid) USING (uid)
LEFT JOIN (SELECT uid, list(struct_pack(mid, score) ORDER BY rank) AS recs FROM ({STREAM_RECS_JOB}) GROUP BY uid)
    USING (uid)
"""

SERVING_EXPORT_JOB = f"""
SELECT stat AS collection, grp, mid, 0 AS pos, value FROM ({STATISTICS_JOB}) WHERE stat <> 'genre_top'
UNION ALL SELECT 'genre_top', genre, mid, rank, score FROM ({GENRE_RANKING}) WHERE rank <= 10
UNION ALL SELECT 'user_recs', uid::VARCHAR, mid, rank, score FROM ({USER_TOP_RECS})
UNION ALL SELECT 'live_recs', uid::VARCHAR, mid, rank, score FROM ({STREAM_RECS_JOB})
UNION ALL SELECT 'movie_recs', mid::VARCHAR, other_mid,
    row_number() OVER (PARTITION BY mid ORDER BY sim DESC, other_mid)::INT, sim FROM ({MOVIE_SIMILARITY})
"""
