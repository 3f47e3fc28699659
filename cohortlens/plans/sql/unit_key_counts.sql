-- uses: curated_participants
-- Curated participants per unit key.
SELECT health_unit_key, count(*) AS participants FROM curated_participants GROUP BY health_unit_key
