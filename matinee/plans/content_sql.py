"""DuckDB SQL reference queries for ``content``."""

_TERMS = r"unnest(regexp_extract_all(lower(text), '[^| \t\n\x0B\f\r]+')) AS term"
_GENRE_TERMS = f"SELECT mid, {_TERMS} FROM (SELECT mid, genres AS text FROM movies)"
_TAG_TERMS = f"SELECT mid, {_TERMS} FROM (SELECT mid, tag AS text FROM movie_tags SEMI JOIN movies USING (mid))"

# Reimplements Spark's 32-bit Murmur3 with seed 42, which mixes each trailing byte as a separate sign-extended block.
_HASHED_GENRE_TERMS = f"""
WITH encoded AS (
    SELECT mid, strlen(term) AS n,
        list_transform(regexp_extract_all(hex(term), '..'), lambda x: ('0x' || x)::INT::HUGEINT) AS b
    FROM ({_GENRE_TERMS})
), mixed AS (
    SELECT mid, n,
        list_transform(range(n // 4), lambda i:
                b[4 * i + 1] + b[4 * i + 2] * 256 + b[4 * i + 3] * 65536 + b[4 * i + 4] * 16777216)
            || list_transform(b[n // 4 * 4 + 1:], lambda x: if(x < 128, x, x + 4294967040)) AS blocks,
        list_transform(blocks, lambda k: k * 3432918353 % 4294967296) AS spread,
        list_transform(spread, lambda k: (k * 32768 + k // 131072) * 461845907 % 4294967296) AS turned,
        list_reduce(turned, lambda h, k: ((xor(h, k) * 8192 + xor(h, k) // 524288) * 5 + 3864292196) % 4294967296,
            42::HUGEINT) AS h0
    FROM encoded
), finished AS (
    SELECT mid, xor(h0, n::HUGEINT) AS h1,
        xor(h1, h1 // 65536) * 2246822507 % 4294967296 AS h2,
        xor(h2, h2 // 8192) * 3266489909 % 4294967296 AS h3,
        xor(h3, h3 // 65536) AS h4
    FROM mixed
)
SELECT mid, (if(h4 < 2147483648, h4, h4 - 4294967296) % 50 + 50) % 50 AS term FROM finished
"""

_WEIGHTS = """
SELECT mid, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
    count(*) * ln(((SELECT count(*) FROM movies) + 1) / (count(*) OVER (PARTITION BY term) + 1)) AS weight
FROM terms GROUP BY mid, term
"""

_COSINES = f"""
weights AS ({_WEIGHTS}),
unit AS (
    SELECT mid, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY mid)) AS weight
    FROM weights WHERE weight > 0
), pairs AS (
    SELECT a.mid, b.mid AS other_mid, sum(a.weight * b.weight) AS cosine, round(cosine, 6) AS sim
    FROM unit a JOIN unit b ON a.term = b.term AND a.mid <> b.mid GROUP BY a.mid, b.mid
)
SELECT *, row_number() OVER (PARTITION BY mid ORDER BY sim DESC, other_mid)::INT AS rank
FROM pairs WHERE sim > 0.6
"""

GENRE_TFIDF = f"WITH terms AS ({_GENRE_TERMS}) {_WEIGHTS}"

HASHED_GENRE_TFIDF = f"""
SELECT mid, term::INT AS bucket, tf, df, weight FROM (WITH terms AS ({_HASHED_GENRE_TERMS}) {_WEIGHTS})
"""

GENRE_COSINES = f"WITH terms AS ({_GENRE_TERMS}), {_COSINES}"

CONTENT_RECS_JOB = f"SELECT * EXCLUDE (cosine) FROM (WITH terms AS ({_HASHED_GENRE_TERMS}), {_COSINES})"

CONTENT_TOP_NEIGHBOURS = (
    f"SELECT * EXCLUDE (cosine) FROM ({GENRE_COSINES}) WHERE rank <= 20"
)

TAG_CONTENT_NEIGHBOURS = f"""
SELECT * EXCLUDE (cosine) FROM (WITH terms AS ({_TAG_TERMS}), {_COSINES}) WHERE rank <= 20
"""
