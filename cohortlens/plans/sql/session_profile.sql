-- uses: curated_sessions
-- Per journey id: sessions, participants and distinct session numbers.
SELECT journey_id,
       count(*) AS sessions,
       count(DISTINCT participant_master_id) AS participants,
       count(DISTINCT session_number) AS session_numbers
FROM curated_sessions
GROUP BY journey_id
