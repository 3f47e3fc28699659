-- uses: form_cohort
-- The web-form cohort with ids cut to six characters and an ellipsis.
SELECT substr(patient_id, 1, 6) || '…' AS patient_id_masked, data_cadastro, genero, status_whatsapp,
       completou_form_app, jornadas
FROM form_cohort
