-- uses: adherent_users
-- Per city: participants, distinct unit names and mean scores rounded half-even.
SELECT ubs_city, count(*) AS participants, count(DISTINCT ubs_name) AS units,
       round_even(avg(phq_score), 1) AS phq_mean, round_even(avg(gad_score), 1) AS gad_mean
FROM adherent_users GROUP BY ubs_city
