-- uses: curated_participants
-- Curated participant rows against distinct participant ids.
SELECT count(*) AS row_count, count(DISTINCT participant_master_id) AS distinct_ids FROM curated_participants
