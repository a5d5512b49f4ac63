"""DuckDB SQL reference queries for ``lookups``."""

from matinee.plans.statistics_sql import SCORED_MOVIES

MOVIE_LOOKUP = f"""
SELECT request_id, r.mid, m.mid IS NOT NULL AS found, m.* EXCLUDE (mid)
FROM page_requests r LEFT JOIN ({SCORED_MOVIES}) m ON m.mid = r.mid
WHERE route = 'info'
"""

RATING_LOOKUP = """
SELECT seq, e.uid, e.mid, r.uid IS NOT NULL AS found, r.score AS stored_score, r.ts AS stored_ts
FROM rating_events e LEFT JOIN ratings r ON r.uid = e.uid AND r.mid = e.mid
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY r.ts NULLS LAST, r.score NULLS LAST) = 1
"""

USER_LOOKUP = """
SELECT 'username' AS kind, request_id AS lookup_id, u.uid IS NOT NULL AS found,
    u.username, u.uid, u.first, u.pref_genres
FROM page_requests r LEFT JOIN app_users u ON u.username = r.username
WHERE route = 'login'
UNION ALL
SELECT 'uid', seq, u.uid IS NOT NULL, u.username, u.uid, u.first, u.pref_genres
FROM rating_events e LEFT JOIN app_users u ON u.uid = e.uid
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY u.ts NULLS LAST, u.username) = 1
"""

MOVIE_TAG_LOOKUP = """
SELECT uid, mid, tag, ts FROM movie_tags WHERE mid IN (SELECT mid FROM page_requests WHERE route = 'tag')
"""

OWN_TAG_LOOKUP = """
SELECT request_id, t.uid, t.mid, t.tag, t.ts
FROM page_requests r JOIN app_users u USING (username) JOIN movie_tags t ON t.uid = u.uid AND t.mid = r.mid
WHERE route = 'mytag'
"""

USER_RATED_MOVIES = """
SELECT username, mid, uid, score, name, genres, issue
FROM app_users JOIN ratings r USING (uid) JOIN movies USING (mid)
QUALIFY row_number() OVER (PARTITION BY username, mid ORDER BY r.ts DESC NULLS LAST, score DESC NULLS LAST) = 1
"""
