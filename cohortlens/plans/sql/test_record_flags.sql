-- uses: user_docs
-- Test or invalid flag of every user document under the city, flags and audit policies.
WITH f AS (
    SELECT document_id,
           CASE WHEN json_type(j, '$.organization.city') IN ('OBJECT', 'ARRAY') THEN NULL
                ELSE json_extract_string(j, '$.organization.city') END AS city,
           lower(CASE WHEN json_type(j, '$.isTestUser') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.isTestUser') END) AS tu,
           lower(CASE WHEN json_type(j, '$.isTest') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.isTest') END) AS t,
           CASE WHEN json_type(j, '$.invalid') IS NULL OR json_type(j, '$.invalid') = 'NULL' THEN NULL
                ELSE json_extract_string(j, '$.invalid') END AS inv_raw,
           lower(CASE WHEN json_type(j, '$.invalid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.invalid') END) AS inv,
           lower(CASE WHEN json_type(j, '$.organization.testEnvironment') IN ('OBJECT', 'ARRAY') THEN NULL
                      ELSE json_extract_string(j, '$.organization.testEnvironment') END) AS te
    FROM user_docs
)
SELECT document_id AS user_id,
       CASE WHEN city IS NULL OR regexp_replace(city, '^\s+|\s+$', '', 'g') = '' THEN NULL
            ELSE upper(regexp_replace(city, '^\s+|\s+$', '', 'g')) IN ('FAKE CITY', 'TEST', 'TESTE', 'TESTCITY', 'TESTE CITY') END AS city_policy,
       coalesce(tu = 'true', false) OR coalesce(t = 'true', false) OR (inv_raw IS NOT NULL AND inv_raw <> 'false') AS flags_policy,
       coalesce(tu = 'true', false) OR coalesce(inv = 'true', false) OR coalesce(te = 'true', false)
         OR coalesce(regexp_matches(lower(city), 'test|fake|load|carga|break|quebra'), false) AS audit_policy
FROM f
