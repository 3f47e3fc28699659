-- uses: adherence_status
-- Distinct non-adherent participants per sign-up month, with overall first and last sign-up.
WITH n AS (SELECT * FROM adherence_status WHERE protocol_status = 'Não Aderiu')
SELECT strftime(created_at, '%Y-%m') AS month, count(DISTINCT user_id) AS participants,
       (SELECT min(created_at) FROM n) AS first_signup, (SELECT max(created_at) FROM n) AS last_signup
FROM n GROUP BY 1
