-- uses: adherence_status
-- One row per adherent participant with its participant columns.
SELECT DISTINCT user_id, health_unit_key, ubs_name, ubs_city, gender, phq_score, gad_score, created_at
FROM adherence_status
WHERE protocol_status = 'Aderiu'
