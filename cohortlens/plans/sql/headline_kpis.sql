-- uses: adherence_status, adherent_participants
-- Head count, mean current scores, and completed rows over all adherent rows × 100.
SELECT (SELECT count(*) FROM adherent_participants) AS participants,
       (SELECT avg(phq_score) FROM adherent_participants) AS phq_mean,
       (SELECT avg(gad_score) FROM adherent_participants) AS gad_mean,
       (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE "isCompleted") / count(*) END
        FROM adherence_status WHERE protocol_status = 'Aderiu') AS completion_rate
