-- uses: curated_sessions, curated_journeys
-- Sessions whose (participant, journey id) pair has no curated journey.
SELECT count(*) AS orphan_sessions
FROM curated_sessions s
WHERE NOT EXISTS (
    SELECT 1 FROM curated_journeys j
    WHERE j.participant_master_id = s.participant_master_id AND j.journey_id = s.journey_id
)
