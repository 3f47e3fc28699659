-- uses: curated_participants
-- Share of participants per value of quality flag, gender and risk (1 decimal).
WITH long AS (
    SELECT 'record_quality_flag' AS attribute, record_quality_flag AS value FROM curated_participants
    UNION ALL SELECT 'gender', gender FROM curated_participants
    UNION ALL SELECT 'risk', risk FROM curated_participants
)
SELECT attribute, value, count(*) AS participants,
       round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY attribute), 1) AS pct
FROM long GROUP BY attribute, value
