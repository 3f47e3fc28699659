-- uses: unit_summary
-- The unit summary with units under five participants suppressed.
SELECT ubs_name,
       CASE WHEN participants >= 5 THEN participants END AS participants,
       CASE WHEN participants >= 5 THEN phq_mean END AS phq_mean,
       CASE WHEN participants >= 5 THEN gad_mean END AS gad_mean,
       CASE WHEN participants >= 5 THEN completion_pct END AS completion_pct,
       participants < 5 AS suppressed
FROM unit_summary
