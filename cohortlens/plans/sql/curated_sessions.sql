-- Curated sessions: one row per latest session document whose userId (from
-- path_params) is non-blank, with number, completion flag and derived status.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY document_name ORDER BY "timestamp" DESC, event_id DESC) AS rn
        FROM session_changelog
    ) r WHERE rn = 1 AND operation <> 'DELETE'
),
parsed AS (
    SELECT document_id,
           CASE WHEN json_valid(data) THEN data END AS j,
           CASE WHEN json_valid(path_params) THEN path_params END AS pp
    FROM latest
),
leaves AS (
    SELECT document_id,
           CASE WHEN json_type(pp, '$.userId') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(pp, '$.userId') END AS user_id,
           CASE WHEN json_type(pp, '$.journeyId') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(pp, '$.journeyId') END AS journey_t,
           regexp_replace(CASE WHEN json_type(j, '$.sessionNumber') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(j, '$.sessionNumber') END, '^\s+|\s+$', '', 'g') AS number_t,
           lower(regexp_replace(CASE WHEN json_type(j, '$.isCompleted') IN ('OBJECT', 'ARRAY') THEN NULL
                                     ELSE json_extract_string(j, '$.isCompleted') END, '^\s+|\s+$', '', 'g')) AS done_t,
           CASE WHEN json_type(j, '$.name') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.name') END AS name_t
    FROM parsed
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(number_t, '-?[0-9]+') THEN TRY_CAST(number_t AS BIGINT) END AS session_number,
           coalesce(done_t = 'true', false) AS is_completed
    FROM leaves
    WHERE user_id IS NOT NULL AND regexp_replace(user_id, '^\s+|\s+$', '', 'g') <> ''
)
SELECT user_id AS participant_master_id,
       user_id AS source_user_id,
       'RESOLVED_DOCUMENT' AS id_reconciliation_status,
       coalesce(nullif(regexp_replace(journey_t, '^\s+|\s+$', '', 'g'), ''), 'UNK') AS journey_id,
       document_id AS session_document_id,
       session_number,
       name_t AS session_name,
       is_completed,
       CASE WHEN is_completed THEN 'COMPLETED'
            WHEN session_number IS NULL THEN 'UNKNOWN'
            WHEN session_number = 1 THEN 'NOT_STARTED'
            ELSE 'IN_PROGRESS' END AS session_status,
       CAST(NULL AS TIMESTAMP) AS event_timestamp
FROM typed
