-- uses: curated_participants, curated_journeys, curated_sessions, curated_scores
-- Days from sign-up to the first journey access, and the participant's weight:
-- max(1, sessions) × max(1, journeys) × max(1, scores).
WITH fj AS (
    SELECT participant_master_id, min(journey_updated_at) AS first_access
    FROM curated_journeys GROUP BY participant_master_id
),
n AS (
    SELECT p.participant_master_id,
           (SELECT count(*) FROM curated_sessions s WHERE s.participant_master_id = p.participant_master_id) AS ns,
           (SELECT count(*) FROM curated_journeys j WHERE j.participant_master_id = p.participant_master_id) AS nj,
           (SELECT count(*) FROM curated_scores c WHERE c.participant_master_id = p.participant_master_id) AS nc
    FROM curated_participants p
)
SELECT p.participant_master_id,
       CAST(date_diff('day', CAST(p.created_at AS DATE), CAST(fj.first_access AS DATE)) AS BIGINT) AS days_to_app,
       CAST(greatest(n.ns, 1) * greatest(n.nj, 1) * greatest(n.nc, 1) AS BIGINT) AS weight
FROM curated_participants p
JOIN fj USING (participant_master_id)
JOIN n USING (participant_master_id)
WHERE p.created_at IS NOT NULL AND fj.first_access IS NOT NULL
