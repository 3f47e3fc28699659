-- uses: form_cohort
-- Distinct patients and mean journeys per gender, messaging and form status.
SELECT genero, status_whatsapp, completou_form_app, count(DISTINCT patient_id) AS patients, avg(jornadas) AS mean_journeys
FROM form_cohort
GROUP BY genero, status_whatsapp, completou_form_app
