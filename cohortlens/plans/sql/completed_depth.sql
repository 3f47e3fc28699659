-- uses: curated_sessions
-- Per journey id over completed sessions: highest and mean number, participants.
SELECT journey_id,
       max(session_number) AS max_number,
       avg(session_number) AS mean_number,
       count(DISTINCT participant_master_id) AS participants
FROM curated_sessions
WHERE is_completed
GROUP BY journey_id
