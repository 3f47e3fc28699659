-- uses: adherent_users
-- Mean current PHQ and GAD per unit name.
SELECT ubs_name, avg(phq_score) AS phq_mean, avg(gad_score) AS gad_mean FROM adherent_users GROUP BY ubs_name
