-- uses: curated_participants, curated_journeys, curated_scores
-- Participants with and without a journey, and with and without a score.
WITH f AS (
    SELECT p.participant_master_id,
           EXISTS (SELECT 1 FROM curated_journeys j WHERE j.participant_master_id = p.participant_master_id) AS hj,
           EXISTS (SELECT 1 FROM curated_scores s WHERE s.participant_master_id = p.participant_master_id) AS hs
    FROM curated_participants p
)
SELECT 'journey' AS child, 'with' AS status, count(*) FILTER (WHERE hj) AS participants FROM f
UNION ALL SELECT 'journey', 'without', count(*) FILTER (WHERE NOT hj) FROM f
UNION ALL SELECT 'score', 'with', count(*) FILTER (WHERE hs) FROM f
UNION ALL SELECT 'score', 'without', count(*) FILTER (WHERE NOT hs) FROM f
