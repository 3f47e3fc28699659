-- uses: adherent_users, user_docs
-- Adherent participants with display gender, whole-year age on 2026-05-13 and age band.
WITH b AS (
    SELECT document_id AS user_id,
           max(CASE WHEN regexp_full_match(regexp_replace(json_extract_string(j, '$.birthDate._seconds'), '^\s+|\s+$', '', 'g'), '-?[0-9]+')
                     AND TRY_CAST(regexp_replace(json_extract_string(j, '$.birthDate._seconds'), '^\s+|\s+$', '', 'g') AS BIGINT)
                         BETWEEN -62135596800 AND 253402300799
                    THEN CAST(make_timestamp(TRY_CAST(regexp_replace(json_extract_string(j, '$.birthDate._seconds'), '^\s+|\s+$', '', 'g') AS BIGINT) * 1000000) AS DATE)
               END) AS birth
    FROM user_docs
    WHERE json_type(j, '$.birthDate._seconds') NOT IN ('OBJECT', 'ARRAY')
    GROUP BY document_id
),
a AS (
    SELECT u.*, CAST(2026 - year(b.birth)
                     - CASE WHEN 5 < month(b.birth) OR (5 = month(b.birth) AND 13 < day(b.birth)) THEN 1 ELSE 0 END AS INTEGER) AS age
    FROM adherent_users u LEFT JOIN b USING (user_id)
)
SELECT *,
       CASE gender WHEN 'FEMININO' THEN 'Feminino' WHEN 'MASCULINO' THEN 'Masculino' WHEN 'OUTRO' THEN 'Outro'
            ELSE 'Não informado' END AS display_gender,
       CASE WHEN age IS NULL THEN 'Não informado' WHEN age < 18 THEN '< 18' WHEN age <= 29 THEN '18–29'
            WHEN age <= 39 THEN '30–39' WHEN age <= 49 THEN '40–49' WHEN age <= 59 THEN '50–59'
            WHEN age <= 69 THEN '60–69' WHEN age <= 79 THEN '70–79' ELSE '80+' END AS age_band
FROM a
