-- uses: user_bands
-- Participants and moderate-or-above cases per unit name and overall (unit NULL).
WITH f AS (
    SELECT ubs_name, phq_band IN ('Moderada', 'Moderadamente grave', 'Grave') AS phq, gad_band IN ('Moderada', 'Grave') AS gad
    FROM user_bands
),
s AS (
    SELECT ubs_name, count(*) AS participants, count(*) FILTER (WHERE phq) AS phq_cases, count(*) FILTER (WHERE gad) AS gad_cases
    FROM f GROUP BY ubs_name
    UNION ALL
    SELECT NULL, count(*), count(*) FILTER (WHERE phq), count(*) FILTER (WHERE gad) FROM f
)
SELECT ubs_name, participants, phq_cases, 100.0 * phq_cases / nullif(participants, 0) AS phq_pct,
       gad_cases, 100.0 * gad_cases / nullif(participants, 0) AS gad_pct
FROM s
