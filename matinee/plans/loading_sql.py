"""DuckDB SQL reference queries for ``loading``."""

_FIELDS = r"""
split AS (
    SELECT *, string_split(line, CASE file_name WHEN 'movies' THEN '^' ELSE ',' END) AS raw FROM import_lines
), fields AS (
    SELECT *,
        list_transform(raw, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f,
        list_transform(f, lambda x: if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS BIGINT), NULL)) AS i,
        list_transform(f, lambda x: if(
            regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(x AS DOUBLE)),
            try_cast(x AS DOUBLE), NULL)) AS d
    FROM split
), checked AS (
    SELECT *,
        CASE file_name WHEN 'movies' THEN 10 WHEN 'users' THEN 6 WHEN 'ratings' THEN 4 WHEN 'tags' THEN 4 END
            AS width,
        CASE
            WHEN i[1] IS NULL THEN 1
            WHEN file_name IN ('ratings', 'tags') AND i[2] IS NULL THEN 2
            WHEN file_name = 'ratings' AND d[3] IS NULL THEN 3
            WHEN file_name IN ('ratings', 'tags') AND i[4] IS NULL THEN 4
            WHEN file_name = 'users' AND lower(f[4]) NOT IN ('true', 'false') THEN 4
            WHEN file_name = 'users' AND i[6] IS NULL THEN 6
        END AS bad_field,
        CASE
            WHEN width IS NULL THEN 'unknown_file'
            WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
            WHEN len(f) < width THEN 'too_few_fields'
            WHEN bad_field IS NOT NULL THEN 'bad_value'
        END AS reason
    FROM fields
), good AS (SELECT * FROM checked WHERE reason IS NULL)
"""

MOVIE_LINES = f"""
WITH {_FIELDS}
SELECT line_id, i[1] AS mid, f[2] AS name, f[3] AS descri, f[4] AS timelong, f[5] AS issue, f[6] AS shoot,
    f[7] AS language, f[8] AS genres, f[9] AS actors, f[10] AS directors
FROM good WHERE file_name = 'movies'
"""

LOAD_MOVIES = f"SELECT * EXCLUDE (line_id) FROM ({MOVIE_LINES})"

LOAD_RATINGS = f"""
WITH {_FIELDS}
SELECT i[1] AS uid, i[2] AS mid, d[3] AS score, i[4] AS ts FROM good WHERE file_name = 'ratings'
"""

LOAD_TAGS = f"""
WITH {_FIELDS}
SELECT i[1] AS uid, i[2] AS mid, f[3] AS tag, i[4] AS ts FROM good WHERE file_name = 'tags'
"""

LOAD_USERS = f"""
WITH {_FIELDS}
SELECT i[1] AS uid, raw[2] AS username, lower(f[4]) = 'true' AS first,
    list_filter(string_split(f[5], '|'), lambda x: x <> '') AS pref_genres, i[6] AS ts
FROM good WHERE file_name = 'users'
"""

LOAD_REJECTS = f"""
WITH {_FIELDS}
SELECT line_id, file_name, reason, if(reason = 'bad_value', bad_field, NULL) AS field_no
FROM checked WHERE reason IS NOT NULL
"""

DATA_LOAD_JOB = f"""
SELECT m.*, t.tags
FROM ({LOAD_MOVIES}) m
LEFT JOIN (SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags FROM ({LOAD_TAGS}) GROUP BY mid) t
    USING (mid)
"""
