"""DuckDB SQL queries for the final results of the ``streams`` plans."""

from matinee.plans.maintenance_sql import (
    APPEND_TAGS,
    CHOICES_APPLIED_TO_ACCOUNTS,
    EVENT_PAIRS,
    REGISTER_USERS,
    UPSERT_RATINGS,
)
from matinee.plans.search_sql import DOCUMENTS_WITH_POSTED_TAGS
from matinee.plans.statistics_sql import YEARMONTH

_PADDING_PATTERN = r"'^[\x00-\x20]+|[\x00-\x20]+$'"

_PAYLOADS = f"""
SELECT seq, regexp_replace(split_part(line, 'MOVIE_RATING_PREFIX:', 2), {_PADDING_PATTERN}, '', 'g') AS payload
FROM service_log WHERE contains(line, 'MOVIE_RATING_PREFIX:')
"""

LOG_FILTER_JOB = f"SELECT * FROM ({_PAYLOADS}) WHERE payload <> ''"

PARSE_RATING_LOG_STREAM = rf"""
WITH fields AS (
    SELECT seq, list_transform(string_split(payload, '|'), lambda x: regexp_replace(x, {_PADDING_PATTERN}, '', 'g')) AS f,
        list_transform(f, lambda x: if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS BIGINT), NULL)) AS i
    FROM ({_PAYLOADS})
), typed AS (
    SELECT seq, i[1] AS uid, i[2] AS mid, try_cast(f[3] AS DOUBLE) AS score, i[4] AS ts
    FROM fields
    WHERE uid IS NOT NULL AND mid IS NOT NULL AND ts IS NOT NULL AND isfinite(score)
        AND regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT seq, uid IS NOT NULL AS valid, uid, mid, score, ts FROM fields LEFT JOIN typed USING (seq)
"""

LOGGED_EVENTS = (
    f"SELECT seq, uid, mid, score, ts FROM ({PARSE_RATING_LOG_STREAM}) WHERE valid"
)

RATING_HISTORY_STREAM = """
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY ts DESC, seq DESC)::INT AS pos, seq, mid, score, ts,
    pos <= 20 AS recent
FROM rating_events QUALIFY pos <= 40
"""

RATING_INTAKE_JOB = f"""
SELECT uid, mid, score, if(n_stored IS NULL, ts, stored_ts) AS ts, n_stored IS NULL AS inserted, n_events,
    coalesce(n_kept, 0)::INT AS in_history
FROM ({EVENT_PAIRS})
LEFT JOIN (SELECT uid, mid, min(ts) AS stored_ts, count(*) AS n_stored FROM ratings GROUP BY ALL) USING (uid, mid)
LEFT JOIN (SELECT uid, mid, count(*) AS n_kept FROM ({RATING_HISTORY_STREAM}) GROUP BY ALL) USING (uid, mid)
"""

TAG_INTAKE_JOB = f"""
SELECT d.mid, tags, count(t.seq) AS n_added, count(t.mid) AS n_tag_rows
FROM ({DOCUMENTS_WITH_POSTED_TAGS}) d LEFT JOIN ({APPEND_TAGS}) t ON t.mid = d.mid GROUP BY d.mid, tags
"""

ACCOUNT_INTAKE_JOB = f"""
WITH accounts AS (
    SELECT *, NULL::BIGINT AS since FROM app_users
    UNION ALL
    SELECT r.username, r.uid, true, [], ts, seq
    FROM ({REGISTER_USERS}) r JOIN change_requests USING (seq) WHERE status = 'accepted'
)
{CHOICES_APPLIED_TO_ACCOUNTS}
"""

MOVIE_STATS_STREAM = f"""
SELECT mid, count(*) AS n_ratings, avg(score) AS avg_score FROM ({UPSERT_RATINGS}) GROUP BY mid
"""

HOT_MOVIES_STREAM = f"""
WITH pairs AS (
    SELECT mid, min(ts) AS ts FROM ({LOGGED_EVENTS}) WHERE ts BETWEEN 0 AND 253402300799 GROUP BY uid, mid
), counts AS (SELECT {YEARMONTH} AS yearmonth, mid, count(*) AS n_ratings FROM pairs GROUP BY ALL)
SELECT yearmonth, row_number() OVER (PARTITION BY yearmonth ORDER BY n_ratings DESC, mid)::INT AS rank,
    mid, n_ratings
FROM counts QUALIFY rank <= 6
"""
