"""DuckDB SQL reference queries for the final results of ``live``.

The shared fragments depend on two CTEs that each query defines: ``feed``, the rating events, and ``links``,
where ``sim`` ranks a movie's neighbours and ``cosine`` is used to compute the score.
"""

from matinee.plans.content_sql import GENRE_COSINES
from matinee.plans.maintenance_sql import NEIGHBOUR_ENTRIES
from matinee.plans.model_sql import VECTOR_COSINES
from matinee.plans.statistics_sql import YEARMONTH
from matinee.plans.streams_sql import LOGGED_EVENTS

_ALL_EVENTS = "feed AS (FROM rating_events)"
_IN_LAST_WEEK = "ts > (SELECT max(ts) FROM rating_events) - 604800"
_IS_ACTIVE_USER = f"uid IN (SELECT uid FROM rating_events WHERE {_IN_LAST_WEEK})"
_NEIGHBOURS = f"links AS (SELECT *, sim AS cosine FROM ({NEIGHBOUR_ENTRIES}))"

_CANDIDATES = """
history AS (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts DESC, seq DESC)::INT AS pos
    FROM feed QUALIFY pos <= 20
), candidates AS (
    SELECT h.uid, l.other_mid AS mid, h.mid AS trigger_mid, h.seq AS trigger_seq, l.sim,
        row_number() OVER (PARTITION BY h.uid ORDER BY l.sim DESC, l.other_mid)::INT AS place
    FROM history h JOIN links l ON l.mid = h.mid
    WHERE h.pos = 1
        AND NOT EXISTS (FROM ratings r WHERE r.uid = h.uid AND r.mid = l.other_mid)
        AND NOT EXISTS (FROM feed e WHERE e.uid = h.uid AND e.mid = l.other_mid)
    QUALIFY place <= 20
)
"""

_SCORE = """
round(avg(l.cosine * h.score)
    + log10(greatest(1, count(*) FILTER (h.score > 3))) - log10(greatest(1, count(*) FILTER (h.score <= 3))), 6)
"""

_LISTS = f"""
{_CANDIDATES},
scores AS (
    SELECT c.uid, c.mid, c.trigger_seq, {_SCORE} AS score
    FROM candidates c
    JOIN history h ON h.uid = c.uid
    JOIN links l ON l.mid = c.mid AND l.other_mid = h.mid AND l.sim > 0.6
    GROUP BY c.uid, c.mid, c.trigger_seq
)
SELECT uid, mid, score, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid)::INT AS rank, trigger_seq
FROM scores
"""

UNSEEN_CANDIDATES = f"""
WITH {_ALL_EVENTS}, {_NEIGHBOURS}, {_CANDIDATES}
SELECT uid, mid, trigger_mid, sim, place AS rank FROM candidates
"""

CANDIDATE_EVIDENCE = f"""
WITH {_ALL_EVENTS}, {_NEIGHBOURS}, {_CANDIDATES}
SELECT c.uid, c.mid, h.pos, h.mid AS rated_mid, h.score AS rated_score, coalesce(l.sim, 0) AS sim,
    CASE WHEN coalesce(l.sim, 0) <= 0.6 THEN 'none' WHEN h.score > 3 THEN 'liked' ELSE 'disliked' END AS effect
FROM candidates c JOIN history h ON h.uid = c.uid LEFT JOIN links l ON l.mid = c.mid AND l.other_mid = h.mid
"""

STREAM_RECS_JOB = (
    f"SELECT uid, mid, score, rank FROM (WITH {_ALL_EVENTS}, {_NEIGHBOURS}, {_LISTS})"
)

LOG_TO_RECS_STREAM = f"WITH feed AS ({LOGGED_EVENTS}), {_NEIGHBOURS}, {_LISTS}"

CONTENT_STREAM_RECS = f"""
SELECT uid, mid, score, rank FROM (WITH {_ALL_EVENTS}, links AS ({GENRE_COSINES}), {_LISTS})
"""

_EARLIER_LISTS = f"WITH feed AS (FROM rating_events WHERE NOT {_IN_LAST_WEEK}), {_NEIGHBOURS}, {_LISTS}"

STREAM_RECS_MODEL_SWAP = f"""
SELECT uid, mid, score, rank, 'old' AS model FROM ({_EARLIER_LISTS}) WHERE NOT {_IS_ACTIVE_USER}
UNION ALL
SELECT uid, mid, score, rank, 'new' FROM (WITH {_ALL_EVENTS}, links AS ({VECTOR_COSINES}), {_LISTS})
WHERE {_IS_ACTIVE_USER}
"""

REPLACE_USER_RECS = f"""
SELECT uid, CASE WHEN NOT active THEN 'kept' WHEN fresh IS NULL THEN 'cleared' ELSE 'replaced' END AS status,
    coalesce(earlier, []) AS old_mids, coalesce(if(active, fresh, earlier), []) AS mids
FROM (SELECT DISTINCT uid, {_IS_ACTIVE_USER} AS active FROM rating_events)
LEFT JOIN (SELECT uid, list(mid ORDER BY rank) AS earlier FROM ({_EARLIER_LISTS}) GROUP BY uid) USING (uid)
LEFT JOIN (SELECT uid, list(mid ORDER BY rank) AS fresh FROM ({STREAM_RECS_JOB}) GROUP BY uid) USING (uid)
"""

RESCORE_EVERY_EVENT = f"""
WITH {_NEIGHBOURS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seq) AS n FROM rating_events),
candidates AS (
    SELECT e.seq, e.uid, e.n, l.other_mid AS mid
    FROM numbered e JOIN links l ON l.mid = e.mid
    WHERE NOT EXISTS (FROM ratings r WHERE r.uid = e.uid AND r.mid = l.other_mid)
        AND NOT EXISTS (FROM rating_events k WHERE k.uid = e.uid AND k.mid = l.other_mid AND k.seq <= e.seq)
    QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY l.sim DESC, l.other_mid) <= 20
), scores AS (
    SELECT c.seq, c.mid, c.uid, {_SCORE} AS score
    FROM (SELECT *, unnest(range(n - 19, n + 1)) AS earlier FROM candidates) c
    JOIN numbered h ON h.uid = c.uid AND h.n = c.earlier
    JOIN links l ON l.mid = c.mid AND l.other_mid = h.mid AND l.sim > 0.6
    GROUP BY c.seq, c.mid, c.uid
)
SELECT *, row_number() OVER (PARTITION BY seq ORDER BY score DESC, mid)::INT AS rank FROM scores
"""

LIVE_HIT_RATE = f"""
WITH offered AS ({RESCORE_EVERY_EVENT}),
followers AS (
    SELECT mid, ts, lag(seq) OVER (PARTITION BY uid ORDER BY seq) AS previous
    FROM rating_events QUALIFY previous IS NOT NULL
)
SELECT {YEARMONTH} AS yearmonth, count(*) AS n_ratings,
    count(*) FILTER (previous IN (SELECT seq FROM offered)) AS n_offered,
    count(rank) AS n_hits, avg(coalesce(1 / rank, 0)) AS mrr
FROM followers f LEFT JOIN offered o ON o.seq = f.previous AND o.mid = f.mid
GROUP BY yearmonth
"""
