-- Typed distinct (user, whole session number, completed) rows of the flat export.
WITH t AS (
    SELECT user_id,
           regexp_replace(sessionNumber, '^\s+|\s+$', '', 'g') AS n,
           lower(regexp_replace(isCompleted, '^\s+|\s+$', '', 'g')) AS c
    FROM session_export
)
SELECT DISTINCT user_id,
       CASE WHEN regexp_full_match(n, '-?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(n, '\.0*$', '') AS BIGINT) END AS session_number,
       CASE c WHEN 'true' THEN true WHEN 'false' THEN false END AS is_completed
FROM t
WHERE regexp_full_match(n, '-?[0-9]+(\.0*)?') AND TRY_CAST(regexp_replace(n, '\.0*$', '') AS BIGINT) IS NOT NULL
