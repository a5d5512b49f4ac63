"""DuckDB SQL equivalents of the ``model`` plans that do not depend on random initialization."""

_DOT = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"

PREDICT_RATINGS = f"""
SELECT uid, mid, {_DOT} AS prediction
FROM (SELECT DISTINCT uid, mid FROM rating_events)
JOIN user_factors u USING (uid) JOIN movie_factors m USING (mid)
"""

SAVED_MODEL_RMSE = f"""
SELECT count(miss) AS n_scored, count(*) - count(miss) AS n_skipped, sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT score - {_DOT} AS miss
    FROM ratings LEFT JOIN user_factors u USING (uid) LEFT JOIN movie_factors m USING (mid)
)
"""

MODEL_COVERAGE = """
SELECT 'user' AS kind, uid AS id, count(*) AS n_ratings, uid IN (SELECT uid FROM user_factors) AS in_model
FROM ratings WHERE score IS NOT NULL GROUP BY uid
UNION ALL
SELECT 'movie', mid, count(*), mid IN (SELECT mid FROM movie_factors)
FROM ratings WHERE score IS NOT NULL GROUP BY mid
"""

USER_TOP_RECS = f"""
SELECT uid, mid, score, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid)::INT AS rank
FROM (SELECT uid, mid, round({_DOT}, 6) AS score FROM user_factors u, movie_factors m)
WHERE score > 0 QUALIFY rank <= 20
"""

VECTOR_COSINES = f"""
WITH vectors AS (
    SELECT *, sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[])) AS norm
    FROM movie_factors WHERE norm > 0
)
SELECT u.mid, m.mid AS other_mid, {_DOT} / (u.norm * m.norm) AS cosine, round(cosine, 6) AS sim
FROM vectors u JOIN vectors m ON u.mid <> m.mid WHERE sim > 0.6
"""

MOVIE_SIMILARITY = f"SELECT mid, other_mid, sim FROM ({VECTOR_COSINES})"
