-- uses: curated_journeys
-- The twenty participants with most distinct journeys among those with more than one.
SELECT participant_master_id, count(DISTINCT journey_id) AS journeys
FROM curated_journeys
GROUP BY participant_master_id
HAVING count(DISTINCT journey_id) > 1
ORDER BY journeys DESC, participant_master_id
LIMIT 20
