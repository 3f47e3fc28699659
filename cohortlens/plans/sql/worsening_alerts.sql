-- uses: score_change
-- Participants whose latest score in a family is at least five points above their first.
WITH last AS (
    SELECT participant_id, family, arg_max(seq, seq) AS seq, arg_max(score, seq) AS latest_score,
           arg_max(score_timestamp, seq) AS latest_at, arg_max(change_from_baseline, seq) AS change,
           max(CASE WHEN seq = 1 THEN score END) AS baseline_score
    FROM score_change GROUP BY participant_id, family
)
SELECT participant_id, family, baseline_score, latest_score, latest_score - baseline_score AS delta, latest_at
FROM last WHERE seq > 1 AND change >= 5
