-- uses: curated_journeys
-- Active journeys whose last access is older than 14 days before 2026-05-13 12:00 UTC.
SELECT participant_master_id,
       journey_id,
       journey_updated_at,
       CAST(date_diff('day', CAST(journey_updated_at AS DATE), DATE '2026-05-13') AS BIGINT) AS days_inactive
FROM curated_journeys
WHERE journey_status = 'ACTIVE'
  AND journey_updated_at IS NOT NULL
  AND journey_updated_at < TIMESTAMP '2026-04-29 12:00:00'
