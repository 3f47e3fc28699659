-- uses: adherence_status
-- Per adherent participant: session-number groups (NULL is one group), completed
-- groups (any completed row wins) and their ratio.
WITH g AS (
    SELECT user_id, "sessionNumber", bool_or(coalesce("isCompleted", false)) AS done
    FROM adherence_status WHERE protocol_status = 'Aderiu'
    GROUP BY user_id, "sessionNumber"
)
SELECT user_id, count(*) AS total_sessions, count(*) FILTER (WHERE done) AS completed_sessions,
       100.0 * count(*) FILTER (WHERE done) / nullif(count(*), 0) AS completion_pct
FROM g GROUP BY user_id
