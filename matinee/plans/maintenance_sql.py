"""The results of ``maintenance``, in DuckDB SQL."""

EVENT_PAIRS = """
SELECT uid, mid, first(score ORDER BY ts DESC, seq DESC) AS score, min(ts) AS ts, count(*) AS n_events
FROM rating_events GROUP BY uid, mid
"""

UPSERT_RATINGS = f"""
SELECT coalesce(r.uid, e.uid) AS uid, coalesce(r.mid, e.mid) AS mid, coalesce(e.score, r.score) AS score,
    if(r.uid IS NULL, e.ts, r.ts) AS ts,
    CASE WHEN e.uid IS NULL THEN 'kept' WHEN r.uid IS NULL THEN 'inserted' ELSE 'updated' END AS status
FROM ratings r FULL JOIN ({EVENT_PAIRS}) e ON e.uid = r.uid AND e.mid = r.mid
"""

COMPACT_RATINGS = """
SELECT uid, mid, first(score ORDER BY ts DESC NULLS LAST, score DESC) FILTER (score IS NOT NULL) AS score,
    min(ts) AS ts, count(*) AS n_rows
FROM ratings GROUP BY uid, mid
"""

RATINGS_STORE_REWRITE = """
SELECT lookup, id, count(*) AS n_rows, count(score) AS n_scored, coalesce(sum(score), 0) AS score_sum,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT 'uid' AS lookup, uid AS id, * FROM ratings UNION ALL SELECT 'mid', mid, * FROM ratings)
GROUP BY lookup, id
"""

POSTED_TAGS = """
SELECT uid, mid, tag, ts, seq FROM change_requests
WHERE action = 'newtag' AND uid IS NOT NULL AND mid IS NOT NULL AND tag IS NOT NULL
"""

APPEND_TAGS = f"SELECT uid, mid, tag, ts, NULL::BIGINT AS seq FROM movie_tags UNION ALL {POSTED_TAGS}"

REGISTER_USERS = """
WITH encoded AS (
    SELECT seq, username, flatten(list_transform(
        list_transform(range(length(username)), lambda i: unicode(substring(username, i + 1, 1))::BIGINT),
        lambda c: if(c < 65536, [c], [55296 + (c - 65536) // 1024, 56320 + (c - 65536) % 1024])
    )) AS units
    FROM change_requests WHERE action = 'register'
), hashed AS (
    SELECT seq, username, list_reduce(units, lambda h, unit: (31 * h + unit) % 4294967296, 0::BIGINT) AS h,
        if(h < 2147483648, h, h - 4294967296) AS uid
    FROM encoded
), winners AS (
    SELECT * FROM hashed r
    WHERE username IS NOT NULL
        AND NOT EXISTS (FROM app_users u WHERE u.username = r.username)
        AND NOT EXISTS (FROM app_users u WHERE u.uid = r.uid)
    QUALIFY seq = min(seq) OVER (PARTITION BY uid)
)
SELECT seq, username, uid, CASE
    WHEN username IS NULL THEN 'no_name'
    WHEN seq IN (SELECT seq FROM winners) THEN 'accepted'
    WHEN username IN (SELECT username FROM app_users UNION SELECT username FROM winners) THEN 'name_taken'
    ELSE 'id_collision'
END AS status
FROM hashed r
"""

CHOICES_APPLIED_TO_ACCOUNTS = """
SELECT username, uid, if(chosen IS NULL, first, false) AS first,
    if(chosen IS NULL, pref_genres, list_concat(coalesce(pref_genres, []), chosen)) AS pref_genres, ts
FROM accounts
LEFT JOIN (
    SELECT username, flatten(list(list_filter(string_split(genres, ','), lambda g: g <> '') ORDER BY seq))
        AS chosen
    FROM change_requests JOIN accounts USING (username)
    WHERE action = 'pref' AND genres IS NOT NULL AND (since IS NULL OR seq > since)
    GROUP BY username
) USING (username)
"""

UPDATE_PREFERENCES = f"""
WITH accounts AS (SELECT *, NULL::BIGINT AS since FROM app_users) {CHOICES_APPLIED_TO_ACCOUNTS}
"""

RENAME_USERS = (
    "SELECT 'user' || uid AS username, uid, first, pref_genres, ts FROM app_users"
)

DELETE_BY_KEY = """
SELECT 'movies' AS table_name, NULL::BIGINT AS uid, mid, NULL::VARCHAR AS username, NULL::VARCHAR AS tag
FROM movies ANTI JOIN (FROM change_requests WHERE action = 'remove_movie') USING (mid)
UNION ALL SELECT 'ratings', uid, mid, NULL, NULL
FROM ratings ANTI JOIN (FROM change_requests WHERE action = 'remove_rating') USING (uid, mid)
UNION ALL SELECT 'app_users', uid, NULL, username, NULL
FROM app_users ANTI JOIN (FROM change_requests WHERE action = 'remove_user') USING (username)
UNION ALL SELECT 'movie_tags', uid, mid, NULL, tag
FROM movie_tags ANTI JOIN (FROM change_requests WHERE action = 'remove_tag') USING (uid, mid, tag)
"""

NEIGHBOUR_ENTRIES = """
SELECT mid, entry.mid AS other_mid, entry.score AS sim,
    row_number() OVER (PARTITION BY mid ORDER BY entry.score DESC, entry.mid)::INT AS rank
FROM (SELECT mid, unnest(recs) AS entry FROM movie_neighbours)
"""

STORED_LISTS_ROUND_TRIP = f"""
SELECT mid, coalesce(rank, 0) AS pos, other_mid, sim AS score, len(recs)::INT AS n_recs
FROM movie_neighbours LEFT JOIN ({NEIGHBOUR_ENTRIES}) USING (mid)
"""

# DuckDB writes exponents differently, so this holds for scores from 0.001 to ten million, and for 0.
FORMAT_RATING_LOG = """
SELECT seq, 'MOVIE_RATING_PREFIX:' || concat_ws('|', uid, mid, score, ts) AS line FROM rating_events
"""
