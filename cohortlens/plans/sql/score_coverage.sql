-- uses: dashboard_cohort, score_log
-- Per family: cohort participants with a score, a dated score, several scores, and the date range.
WITH cohort AS (SELECT DISTINCT user_id FROM dashboard_cohort),
s AS (
    SELECT l.participant_id, CASE WHEN instrument IN ('PHQ', 'PHQ_JOURNEY') THEN 'PHQ' ELSE 'GAD' END AS family,
           count(*) AS n, count(score_timestamp) AS dated, min(score_timestamp) AS first_ts, max(score_timestamp) AS last_ts
    FROM score_log l JOIN cohort c ON c.user_id = l.participant_id
    WHERE score_total IS NOT NULL AND instrument IN ('PHQ', 'PHQ_JOURNEY', 'GAD', 'GAD_JOURNEY')
    GROUP BY 1, 2
)
SELECT f.family, (SELECT count(*) FROM cohort) AS cohort,
       count(s.participant_id) AS covered,
       count(*) FILTER (WHERE s.dated > 0) AS dated,
       count(*) FILTER (WHERE s.n >= 2) AS multiple,
       min(s.first_ts) AS first_ts, max(s.last_ts) AS last_ts
FROM (VALUES ('PHQ'), ('GAD')) f(family) LEFT JOIN s ON s.family = f.family
GROUP BY f.family
