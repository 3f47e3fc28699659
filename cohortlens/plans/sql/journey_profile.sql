-- uses: curated_journeys
-- Journey totals, and counts by type and by status.
SELECT 'ALL' AS "grouping", CAST(NULL AS VARCHAR) AS value, count(*) AS journeys,
       count(DISTINCT participant_master_id) AS participants, count(DISTINCT journey_id) AS journey_ids
FROM curated_journeys
UNION ALL
SELECT 'TYPE', journey_type, count(*), count(DISTINCT participant_master_id), count(DISTINCT journey_id)
FROM curated_journeys GROUP BY journey_type
UNION ALL
SELECT 'STATUS', journey_status, count(*), count(DISTINCT participant_master_id), count(DISTINCT journey_id)
FROM curated_journeys GROUP BY journey_status
