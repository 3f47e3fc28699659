-- uses: adherent_rows
-- Completed rows over rows with a completion flag, × 100, per unit name.
SELECT ubs_name,
       CASE WHEN count("isCompleted") = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE "isCompleted") / count("isCompleted") END AS completion_pct
FROM adherent_rows GROUP BY ubs_name
