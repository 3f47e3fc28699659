-- uses: curated_health_units, curated_participants, curated_journeys
-- Per city of the unit dimension and overall: units, units with an ACTIVE journey, percentage.
WITH u AS (
    SELECT h.health_unit_key, h.ubs_city,
           EXISTS (SELECT 1 FROM curated_participants p JOIN curated_journeys j USING (participant_master_id)
                   WHERE p.health_unit_key = h.health_unit_key AND j.journey_status = 'ACTIVE') AS active
    FROM curated_health_units h
)
SELECT 'CITY' AS scope_type, ubs_city AS scope_key, count(*) AS units, count(*) FILTER (WHERE active) AS active_units,
       100.0 * count(*) FILTER (WHERE active) / nullif(count(*), 0) AS pct_active
FROM u GROUP BY ubs_city
UNION ALL
SELECT 'GLOBAL', 'GLOBAL', count(*), count(*) FILTER (WHERE active), 100.0 * count(*) FILTER (WHERE active) / nullif(count(*), 0)
FROM u
