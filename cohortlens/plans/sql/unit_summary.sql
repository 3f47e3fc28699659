-- uses: adherence_status, adherent_participants
-- Per unit name: head count, mean scores and completion over flagged rows, rounded half-even.
WITH u AS (
    SELECT ubs_name, count(*) AS participants, avg(phq_score) AS phq_mean, avg(gad_score) AS gad_mean
    FROM adherent_participants GROUP BY ubs_name
),
r AS (
    SELECT ubs_name,
           CASE WHEN count("isCompleted") = 0 THEN 0.0
                ELSE 100.0 * count(*) FILTER (WHERE "isCompleted") / count("isCompleted") END AS completion_pct
    FROM adherence_status WHERE protocol_status = 'Aderiu' GROUP BY ubs_name
)
SELECT u.ubs_name, u.participants, round_even(u.phq_mean, 1) AS phq_mean, round_even(u.gad_mean, 1) AS gad_mean,
       round_even(coalesce(r.completion_pct, 0.0), 1) AS completion_pct
FROM u LEFT JOIN r USING (ubs_name)
