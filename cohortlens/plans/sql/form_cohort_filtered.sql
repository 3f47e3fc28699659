-- uses: form_cohort
-- The web-form cohort narrowed to genero 'F' and messaging 'Habilitado'.
SELECT patient_id, data_cadastro, genero, status_whatsapp, completou_form_app, jornadas
FROM form_cohort
WHERE genero = 'F' AND status_whatsapp = 'Habilitado'
