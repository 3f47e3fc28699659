-- uses: user_docs
-- Curated participants: one row per user document with a non-blank id outside the test cities.
WITH f AS (
    SELECT document_id,
           CASE WHEN json_type(j, '$.id') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.id') END AS id_t,
           upper(regexp_replace(CASE WHEN json_type(j, '$.gender') IN ('OBJECT', 'ARRAY') THEN NULL
                                     ELSE json_extract_string(j, '$.gender') END, '^\s+|\s+$', '', 'g')) AS g,
           upper(regexp_replace(CASE WHEN json_type(j, '$.risk') IN ('OBJECT', 'ARRAY') THEN NULL
                                     ELSE json_extract_string(j, '$.risk') END, '^\s+|\s+$', '', 'g')) AS r,
           regexp_replace(CASE WHEN json_type(j, '$.organization.id') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(j, '$.organization.id') END, '^\s+|\s+$', '', 'g') AS unit_t,
           regexp_replace(CASE WHEN json_type(j, '$.organization.city') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(j, '$.organization.city') END, '^\s+|\s+$', '', 'g') AS city_t,
           regexp_replace(CASE WHEN json_type(j, '$.createdAt._seconds') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(j, '$.createdAt._seconds') END, '^\s+|\s+$', '', 'g') AS created_t,
           CASE WHEN json_type(j, '$.group') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.group') END AS group_t,
           CASE WHEN json_type(j, '$.source') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.source') END AS source_t
    FROM user_docs
    WHERE regexp_replace(document_id, '^\s+|\s+$', '', 'g') <> ''
),
m AS (
    SELECT *,
           CASE WHEN g IN ('F', 'FEMININO', 'FEMALE', 'MULHER') THEN 'FEMININO'
                WHEN g IN ('M', 'MASCULINO', 'MALE', 'HOMEM') THEN 'MASCULINO'
                WHEN g IS NULL OR g IN ('', 'N/A', 'NAO INFORMADO') THEN 'NAO_INFORMADO'
                ELSE 'OUTRO' END AS gender,
           CASE WHEN r IN ('BAIXO', 'LOW', 'B') THEN 'BAIXO'
                WHEN r IN ('MODERADO', 'MODERATE', 'M', 'MED') THEN 'MODERADO'
                WHEN r IN ('ALTO', 'HIGH', 'A', 'H') THEN 'ALTO'
                ELSE 'NAO_CLASSIFICADO' END AS risk,
           coalesce(nullif(unit_t, ''), 'UNK_UHS') AS health_unit_key,
           CASE WHEN regexp_full_match(created_t, '-?[0-9]+') THEN TRY_CAST(created_t AS BIGINT) END AS created_s
    FROM f
    WHERE city_t IS NULL OR upper(city_t) NOT IN ('FAKE CITY', 'TEST', 'TESTE', 'TESTCITY', 'TESTE CITY')
)
SELECT document_id AS participant_master_id,
       document_id AS source_document_id,
       id_t AS source_user_id,
       CAST(NULL AS VARCHAR) AS source_respondent_id,
       'RESOLVED_DOCUMENT' AS id_reconciliation_status,
       gender,
       risk,
       health_unit_key,
       CASE WHEN city_t IS NOT NULL AND city_t <> '' THEN false END AS is_test_record,
       CASE WHEN created_s BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(created_s * 1000000) END AS created_at,
       group_t AS participant_group,
       source_t AS registration_source,
       CASE WHEN gender = 'NAO_INFORMADO' OR risk = 'NAO_CLASSIFICADO' OR health_unit_key = 'UNK_UHS'
            THEN 'WARN' ELSE 'OK' END AS record_quality_flag
FROM m
