-- uses: curated_participants, curated_sessions, curated_health_units, latest_scores
-- Post-cutoff, non-test participants × their sessions (one row with NULL session
-- fields when none), with unit, city and current scores.
SELECT p.participant_master_id AS user_id, p.health_unit_key,
       s.session_number AS "sessionNumber", s.is_completed AS "isCompleted",
       CAST(s.event_timestamp AS VARCHAR) AS "completedDate",
       h.ubs_name, h.ubs_city, p.gender, ls.phq_score, ls.gad_score, p.created_at,
       CAST(epoch(p.created_at) AS BIGINT) AS created_at_seconds, p.is_test_record
FROM curated_participants p
LEFT JOIN curated_sessions s ON s.participant_master_id = p.participant_master_id
LEFT JOIN curated_health_units h ON h.health_unit_key = p.health_unit_key
LEFT JOIN latest_scores ls ON ls.participant_id = p.participant_master_id
WHERE p.created_at >= TIMESTAMP '2026-01-28 00:00:00' AND p.is_test_record IS NOT TRUE
