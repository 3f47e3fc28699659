-- Curated journeys: one row per latest journey document whose owner (the path
-- segment after '/users/') is non-blank, with typed and mapped payload fields.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY document_name ORDER BY "timestamp" DESC, event_id DESC) AS rn
        FROM journey_changelog
    ) r WHERE rn = 1 AND operation <> 'DELETE'
),
parsed AS (
    SELECT document_id,
           CASE WHEN strpos(document_name, '/users/') > 0
                THEN regexp_extract(document_name, '/users/([^/]*)', 1) END AS owner,
           CASE WHEN json_valid(data) THEN data END AS j
    FROM latest
),
leaves AS (
    SELECT owner, document_id,
           CASE WHEN json_type(j, '$.type') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.type') END AS type_t,
           CASE WHEN json_type(j, '$.enabled') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.enabled') END AS enabled_t,
           regexp_replace(CASE WHEN json_type(j, '$.lastSession') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(j, '$.lastSession') END, '^\s+|\s+$', '', 'g') AS last_t,
           regexp_replace(CASE WHEN json_type(j, '$.score') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(j, '$.score') END, '^\s+|\s+$', '', 'g') AS score_t,
           regexp_replace(CASE WHEN json_type(j, '$.lastAccess._seconds') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(j, '$.lastAccess._seconds') END, '^\s+|\s+$', '', 'g') AS access_t
    FROM parsed
    WHERE owner IS NOT NULL AND regexp_replace(owner, '^\s+|\s+$', '', 'g') <> ''
),
typed AS (
    SELECT *,
           upper(regexp_replace(type_t, '^\s+|\s+$', '', 'g')) AS type_u,
           lower(regexp_replace(enabled_t, '^\s+|\s+$', '', 'g')) AS enabled_l,
           CASE WHEN regexp_full_match(score_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(score_t AS DOUBLE) END AS score_d,
           CASE WHEN regexp_full_match(access_t, '-?[0-9]+') THEN TRY_CAST(access_t AS BIGINT) END AS access_s
    FROM leaves
)
SELECT owner AS participant_master_id,
       owner AS source_user_id,
       'RESOLVED_DOCUMENT' AS id_reconciliation_status,
       document_id AS journey_id,
       CASE WHEN type_u IN ('GAD', 'ANXIETY', 'ANSIEDADE') THEN 'ANXIETY'
            WHEN type_u IN ('PHQ', 'DEPRESSION', 'DEPRESSAO', 'DEPRESSÃO') THEN 'DEPRESSION'
            WHEN type_u IS NULL OR type_u = '' THEN 'UNKNOWN'
            ELSE type_u END AS journey_type,
       CASE enabled_l WHEN 'true' THEN 'ACTIVE' WHEN 'false' THEN 'INACTIVE' ELSE 'UNKNOWN' END AS journey_status,
       CASE WHEN regexp_full_match(last_t, '-?[0-9]+') THEN TRY_CAST(last_t AS BIGINT) END AS last_session_number,
       CASE WHEN isfinite(score_d) THEN score_d END AS journey_score,
       CASE WHEN access_s BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(access_s * 1000000) END AS journey_updated_at
FROM typed
