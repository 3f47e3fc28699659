-- uses: adherent_rows
-- Per adherent participant and non-NULL session number: the display status.
SELECT user_id, "sessionNumber", 'Sessão ' || CAST("sessionNumber" AS VARCHAR) AS session_label,
       CASE WHEN bool_or(coalesce("isCompleted", false)) THEN 'Concluída'
            WHEN bool_or("isCompleted" = false) THEN 'Não concluída' ELSE 'N/D' END AS label
FROM adherent_rows WHERE "sessionNumber" IS NOT NULL
GROUP BY user_id, "sessionNumber"
