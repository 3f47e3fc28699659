-- uses: adherence_status, adherent_users
-- Governance figures on non-adherent participants.
WITH n AS (SELECT * FROM adherence_status WHERE protocol_status = 'Não Aderiu'),
k AS (
    SELECT count(DISTINCT user_id) AS non_adherent,
           count(DISTINCT CASE WHEN phq_score IS NOT NULL OR gad_score IS NOT NULL THEN user_id END) AS with_score,
           count(DISTINCT CASE WHEN health_unit_key = 'UNK_UHS' THEN user_id END) AS unk_uhs,
           count(DISTINCT CASE WHEN health_unit_key = 'NO_MATCH' THEN user_id END) AS no_match
    FROM n
),
a AS (SELECT count(*) AS adherent FROM adherent_users)
SELECT non_adherent,
       CASE WHEN non_adherent + adherent = 0 THEN 0.0 ELSE 100.0 * non_adherent / (non_adherent + adherent) END AS share_pct,
       with_score, non_adherent - with_score AS without_score, unk_uhs, no_match
FROM k, a
