-- uses: dashboard_cohort
-- Cohort rows cleaned for display (unit upper-cased, city title-cased, missing values
-- labelled), demo cities dropped, and classified by protocol adherence.
WITH c AS (
    SELECT *,
           upper(regexp_replace(coalesce(ubs_name, 'Não respondeu'), '^\s+|\s+$', '', 'g')) AS name_c,
           list_aggr(list_transform(regexp_extract_all(regexp_replace(coalesce(ubs_city, 'Não respondeu'), '^\s+|\s+$', '', 'g'),
                                                       '(\p{L}+|\P{L}+)'),
                                    lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END),
                     'string_agg', '') AS city_c,
           coalesce(gender, 'N/A') AS gender_c
    FROM dashboard_cohort
),
k AS (
    SELECT *,
           CASE WHEN upper(regexp_replace(health_unit_key, '^\s+|\s+$', '', 'g')) IN ('UNK_UHS', 'NO_MATCH')
                  OR ((health_unit_key IS NULL OR upper(regexp_replace(health_unit_key, '^\s+|\s+$', '', 'g')) IN ('', 'NONE', 'NULL', 'NAN'))
                      AND (upper(name_c) = 'NÃO RESPONDEU' OR upper(city_c) = 'NÃO RESPONDEU'))
                THEN 'Não Aderiu' ELSE 'Aderiu' END AS protocol_status
    FROM c
    WHERE coalesce(city_c, '') NOT IN ('Fake City', 'N/A', '')
)
SELECT user_id, health_unit_key, "sessionNumber", "isCompleted", name_c AS ubs_name, city_c AS ubs_city,
       gender_c AS gender, phq_score, gad_score, created_at, protocol_status,
       CASE WHEN protocol_status = 'Não Aderiu' THEN 'Sem UBS/município informado' ELSE 'UBS/município informado' END AS ubs_status
FROM k
