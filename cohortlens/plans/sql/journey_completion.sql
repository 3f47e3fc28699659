-- uses: curated_journeys, curated_sessions
-- Per curated journey: expected last session, highest completed session (0 if none), complete flag.
SELECT j.participant_master_id,
       j.journey_id,
       max(j.last_session_number) AS last_session_number,
       coalesce(max(CASE WHEN s.is_completed THEN s.session_number END), 0) AS max_completed,
       coalesce(max(j.last_session_number) > 0
                AND coalesce(max(CASE WHEN s.is_completed THEN s.session_number END), 0) >= max(j.last_session_number),
                false) AS is_complete
FROM curated_journeys j
LEFT JOIN curated_sessions s
  ON s.participant_master_id = j.participant_master_id AND s.journey_id = j.journey_id
GROUP BY j.participant_master_id, j.journey_id
