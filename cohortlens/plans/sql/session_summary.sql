-- uses: adherence_status
-- Per city and unit: participants, distinct session numbers, completed rows and their ratio.
SELECT ubs_city, ubs_name,
       count(DISTINCT user_id) AS participants,
       count(DISTINCT "sessionNumber") AS total_sessions,
       count(*) FILTER (WHERE "isCompleted") AS completed,
       round_even(100.0 * count(*) FILTER (WHERE "isCompleted") / nullif(count(DISTINCT "sessionNumber"), 0), 1) AS completion_pct
FROM adherence_status
WHERE protocol_status = 'Aderiu'
GROUP BY ubs_city, ubs_name
