"""DuckDB SQL equivalents of the exact (non-approximate) ``search`` plans."""

from matinee.plans.maintenance_sql import POSTED_TAGS
from matinee.plans.statistics_sql import SCORED_MOVIES

_WORD_PATTERN = r"'[\p{L}\p{N}]+'"

SEARCH_DOCUMENTS = """
SELECT movies.*, tags
FROM movies
LEFT JOIN (SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags FROM movie_tags GROUP BY mid)
    USING (mid)
"""

DOCUMENTS_WITH_POSTED_TAGS = f"""
SELECT * EXCLUDE (added) REPLACE (if(added IS NULL, tags, concat_ws('|', tags, added)) AS tags)
FROM ({SEARCH_DOCUMENTS})
LEFT JOIN (SELECT mid, string_agg(tag, '|' ORDER BY seq) AS added FROM ({POSTED_TAGS}) GROUP BY mid) USING (mid)
"""

_DOCUMENT_POSTINGS = f"""
SELECT field, term, mid, count(*) AS tf, sum(count(*)) OVER (PARTITION BY field, mid)::BIGINT AS field_len,
    count(*) OVER (PARTITION BY field, term) AS df
FROM (
    SELECT field, mid, unnest(regexp_extract_all(lower(text), {_WORD_PATTERN})) AS term
    FROM documents UNPIVOT (text FOR field IN (name, descri, genres, actors, directors, tags))
)
GROUP BY field, term, mid
"""

SEARCH_INDEX_BUILD = f"WITH documents AS ({SEARCH_DOCUMENTS}) {_DOCUMENT_POSTINGS}"

SEARCH_INDEX_UPDATE = f"""
WITH documents AS ({DOCUMENTS_WITH_POSTED_TAGS})
SELECT term, mid, tf, field_len, df, mid IN (SELECT mid FROM ({POSTED_TAGS})) AS touched
FROM ({_DOCUMENT_POSTINGS}) WHERE field = 'tags'
"""

_WEIGHTED_POSTINGS = f"""
postings AS ({SEARCH_INDEX_BUILD}),
weighted AS (
    SELECT *, ln(1 + (n - df + 0.5::DOUBLE) / (df + 0.5)) AS idf,
        idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * field_len / avg_len)) AS weight
    FROM postings
    JOIN (SELECT field, count(DISTINCT mid) AS n, sum(tf) / n AS avg_len FROM postings GROUP BY field)
        USING (field)
)
"""

TEXT_SEARCH = f"""
WITH {_WEIGHTED_POSTINGS},
asked AS (
    SELECT DISTINCT query, unnest(regexp_extract_all(lower(query), {_WORD_PATTERN})) AS term
    FROM page_requests WHERE route = 'search'
), per_field AS (
    SELECT query, mid, sum(weight) AS total FROM asked JOIN weighted USING (term)
    WHERE field IN ('name', 'descri') GROUP BY query, mid, field
)
SELECT query, mid, round(max(total), 6) AS score,
    row_number() OVER (PARTITION BY query ORDER BY score DESC, mid)::INT AS rank
FROM per_field GROUP BY query, mid QUALIFY rank <= 100
"""

# DuckDB's Levenshtein distance counts bytes, so each pair is first re-encoded as one ASCII character per code point.
FUZZY_GENRE_SEARCH = f"""
WITH asked AS (
    SELECT DISTINCT query, regexp_extract_all(trim(lower(query), ' '), '(?s).') AS word
    FROM page_requests WHERE route = 'genres' AND len(word) > 0
), terms AS (
    SELECT regexp_extract_all(term, '.') AS term, list(mid) AS mids
    FROM (SELECT mid, unnest(regexp_extract_all(lower(genres), {_WORD_PATTERN})) AS term FROM movies) GROUP BY ALL
), compared AS (
    SELECT *, levenshtein(
        array_to_string(list_transform(word, lambda c: chr(1 + coalesce(list_position(term, c), 0))), ''),
        array_to_string(list_transform(term, lambda c: chr(1 + list_position(term, c))), '')) AS edits
    FROM asked, terms
), matches AS (
    SELECT query, unnest(mids) AS mid, 1 - edits / greatest(len(word), len(term)) AS closeness
    FROM compared WHERE edits <= CASE WHEN len(word) <= 2 THEN 0 WHEN len(word) <= 5 THEN 1 ELSE 2 END
)
SELECT query, mid, round(max(closeness), 6) AS score,
    row_number() OVER (PARTITION BY query ORDER BY score DESC, mid)::INT AS rank
FROM matches GROUP BY query, mid QUALIFY rank <= 100
"""

SEARCH_RESULT_PAGES = f"""
WITH found AS (
    SELECT 'search' AS route, * FROM ({TEXT_SEARCH}) UNION ALL SELECT 'genres', * FROM ({FUZZY_GENRE_SEARCH})
)
SELECT request_id, route, rank, found.mid, score, name, genres, avg_score
FROM page_requests JOIN found USING (route, query) JOIN ({SCORED_MOVIES}) m ON m.mid = found.mid
"""

TEXT_MATCHES = f"""
WITH {_WEIGHTED_POSTINGS},
chosen AS (
    SELECT mid AS seed_mid, field, term FROM weighted
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY round(tf * idf, 6) DESC, field, term) <= 25
), asked AS (
    SELECT *, greatest(1, 3 * count(*) OVER (PARTITION BY seed_mid) // 10) AS needed FROM chosen
)
SELECT seed_mid, mid, count(*)::INT AS matched, round(sum(weight), 6) AS score,
    row_number() OVER (PARTITION BY seed_mid ORDER BY score DESC, mid)::INT AS rank
FROM asked JOIN weighted USING (field, term)
WHERE mid <> seed_mid GROUP BY seed_mid, mid, needed HAVING count(*) >= needed
"""

MORE_LIKE_THIS = f"SELECT * FROM ({TEXT_MATCHES}) WHERE rank <= 6"
