-- uses: user_docs
-- Web-form users created at or after the cutoff and not flagged as test or invalid.
WITH f AS (
    SELECT document_id, j,
           regexp_replace(json_extract_string(j, '$.createdAt._seconds'), '^\s+|\s+$', '', 'g') AS s1,
           regexp_replace(json_extract_string(j, '$.createdAt.seconds'), '^\s+|\s+$', '', 'g') AS s2,
           regexp_replace(json_extract_string(j, '$.createdAt._nanoseconds'), '^\s+|\s+$', '', 'g') AS n1,
           regexp_replace(json_extract_string(j, '$.createdAt.nanos'), '^\s+|\s+$', '', 'g') AS n2
    FROM user_docs
),
t AS (
    SELECT *,
           coalesce(CASE WHEN regexp_full_match(s1, '-?[0-9]+') THEN TRY_CAST(s1 AS BIGINT) END,
                    CASE WHEN regexp_full_match(s2, '-?[0-9]+') THEN TRY_CAST(s2 AS BIGINT) END) AS secs,
           coalesce(CASE WHEN regexp_full_match(n1, '-?[0-9]+') THEN TRY_CAST(n1 AS BIGINT) END,
                    CASE WHEN regexp_full_match(n2, '-?[0-9]+') THEN TRY_CAST(n2 AS BIGINT) END, 0) AS nanos
    FROM f
),
c AS (
    SELECT *,
           CASE WHEN secs BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(secs * 1000000 + CAST(trunc(nanos / 1000) AS BIGINT)) END AS created_at
    FROM t
)
SELECT document_id AS user_id,
       created_at,
       CAST(created_at AS DATE) AS data_cadastro,
       CASE WHEN upper(regexp_replace(CASE WHEN json_type(j, '$.gender') IN ('OBJECT', 'ARRAY') THEN NULL
                                           ELSE json_extract_string(j, '$.gender') END, '^\s+|\s+$', '', 'g'))
                 IN ('F', 'FEMININO', 'FEMALE') THEN 'F'
            WHEN upper(regexp_replace(CASE WHEN json_type(j, '$.gender') IN ('OBJECT', 'ARRAY') THEN NULL
                                           ELSE json_extract_string(j, '$.gender') END, '^\s+|\s+$', '', 'g'))
                 IN ('M', 'MASCULINO', 'MALE') THEN 'M'
            ELSE 'N/I' END AS genero,
       CASE WHEN json_extract_string(j, '$.whatsapp.authorizedNotifications') = 'true' THEN 'Habilitado'
            ELSE 'Desabilitado' END AS status_whatsapp,
       CASE WHEN coalesce(CASE WHEN json_type(j, '$.forms[0].status') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(j, '$.forms[0].status') END, '') <> '' THEN 'Sim' ELSE 'Não' END
           AS completou_form_app,
       CASE WHEN json_type(j, '$.organization.name') IN ('OBJECT', 'ARRAY') THEN NULL
            ELSE json_extract_string(j, '$.organization.name') END AS org_name,
       CASE WHEN json_type(j, '$.organization.validate') IN ('OBJECT', 'ARRAY') THEN NULL
            ELSE json_extract_string(j, '$.organization.validate') END AS org_validate,
       CASE WHEN json_type(j, '$.source') = 'OBJECT' AND json_type(j, '$.source.name') NOT IN ('OBJECT', 'ARRAY')
            THEN json_extract_string(j, '$.source.name') END AS source_name,
       CASE WHEN json_type(j, '$.whatsapp.whatsappId') IN ('OBJECT', 'ARRAY') THEN NULL
            ELSE json_extract_string(j, '$.whatsapp.whatsappId') END AS whatsapp_id,
       CASE WHEN json_type(j, '$.whatsapp.lastConfirmationResponseAt') IN ('OBJECT', 'ARRAY') THEN NULL
            ELSE json_extract_string(j, '$.whatsapp.lastConfirmationResponseAt') END AS whatsapp_last_confirm
FROM c
WHERE created_at >= TIMESTAMP '2026-01-28 00:00:00'
  AND coalesce(lower(CASE WHEN json_type(j, '$.isTestUser') IN ('OBJECT', 'ARRAY') THEN NULL
                          ELSE json_extract_string(j, '$.isTestUser') END) <> 'true', true)
  AND coalesce(lower(CASE WHEN json_type(j, '$.isTest') IN ('OBJECT', 'ARRAY') THEN NULL
                          ELSE json_extract_string(j, '$.isTest') END) <> 'true', true)
  AND (json_type(j, '$.invalid') IS NULL OR json_type(j, '$.invalid') = 'NULL'
       OR json_extract_string(j, '$.invalid') = 'false')
