-- uses: form_users, enabled_journeys
-- Form users who have enabled journeys, with their journey count.
SELECT f.user_id AS patient_id, f.data_cadastro, f.genero, f.status_whatsapp, f.completou_form_app,
       e.num_jornadas AS jornadas, f.org_name, f.org_validate, f.source_name, f.whatsapp_id, f.whatsapp_last_confirm
FROM form_users f JOIN enabled_journeys e USING (user_id)
