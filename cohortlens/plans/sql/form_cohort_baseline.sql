-- uses: form_cohort, baseline_answers
-- The web-form cohort with the three baseline answers of each patient.
SELECT c.*, b.baseline_ms4, b.baseline_psychtr, b.baseline_psychhosp
FROM form_cohort c LEFT JOIN baseline_answers b ON b.user_id = c.patient_id
