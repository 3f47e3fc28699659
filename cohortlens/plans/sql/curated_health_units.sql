-- uses: user_docs
-- Unit dimension: per trimmed organization id, the candidate with the smallest
-- (upper-cased name, title-cased city); cities of test accounts are excluded.
WITH c AS (
    SELECT regexp_replace(CASE WHEN json_type(j, '$.organization.id') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(j, '$.organization.id') END, '^\s+|\s+$', '', 'g') AS k,
           regexp_replace(CASE WHEN json_type(j, '$.organization.city') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(j, '$.organization.city') END, '^\s+|\s+$', '', 'g') AS city,
           upper(regexp_replace(CASE WHEN json_type(j, '$.organization.name') IN ('OBJECT', 'ARRAY') THEN NULL
                                     ELSE json_extract_string(j, '$.organization.name') END, '^\s+|\s+$', '', 'g')) AS name
    FROM user_docs
),
cand AS (
    SELECT k AS health_unit_key,
           CASE WHEN coalesce(name, '') = '' THEN 'NI' ELSE name END AS ubs_name,
           list_aggr(list_transform(regexp_extract_all(city, '(\p{L}+|\P{L}+)'),
                                    lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END),
                     'string_agg', '') AS ubs_city
    FROM c
    WHERE k IS NOT NULL AND k <> '' AND k <> 'UNK_UHS'
      AND city IS NOT NULL AND city <> '' AND upper(city) NOT IN ('FAKE CITY', 'TEST', 'TESTE', 'TESTCITY', 'TESTE CITY')
)
SELECT health_unit_key, ubs_name, ubs_city, 'ACTIVE' AS health_unit_status
FROM (
    SELECT *, row_number() OVER (PARTITION BY health_unit_key ORDER BY ubs_name, ubs_city) AS rn FROM cand
) r
WHERE rn = 1
