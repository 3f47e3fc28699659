-- uses: latest_users, curated_participants
-- Raw latest user documents against curated participants.
SELECT 'raw' AS layer, count(*) AS row_count FROM latest_users
UNION ALL
SELECT 'curated', count(*) FROM curated_participants
