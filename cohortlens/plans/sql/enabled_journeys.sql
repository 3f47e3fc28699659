-- uses: latest_journeys
-- Per user id from the path: enabled journeys and whether any of them is completed.
WITH j AS (
    SELECT regexp_extract(document_name, '/users/([^/]*)', 1) AS user_id,
           CASE WHEN json_valid(data) THEN data END AS d,
           strpos(document_name, '/users/') > 0 AS has_owner
    FROM latest_journeys
),
t AS (
    SELECT user_id,
           lower(CASE WHEN json_type(d, '$.enabled') IN ('OBJECT', 'ARRAY') THEN NULL
                      ELSE json_extract_string(d, '$.enabled') END) = 'true' AS enabled,
           lower(CASE WHEN json_type(d, '$.isCompleted') IN ('OBJECT', 'ARRAY') THEN NULL
                      ELSE json_extract_string(d, '$.isCompleted') END) = 'true' AS completed
    FROM j WHERE has_owner
)
SELECT user_id, count(*) AS num_jornadas, coalesce(bool_or(completed), false) AS has_completed_journey
FROM t
WHERE enabled
GROUP BY user_id
