-- uses: score_log
-- Each dated score per participant and family with its change from the first and the previous score.
WITH f AS (
    SELECT *, CASE WHEN instrument IN ('PHQ', 'PHQ_JOURNEY') THEN 'PHQ' WHEN instrument IN ('GAD', 'GAD_JOURNEY') THEN 'GAD' END AS family
    FROM score_log WHERE score_total IS NOT NULL AND score_timestamp IS NOT NULL
),
s AS (
    SELECT participant_id, family, score_timestamp, score_total, source_document_id,
           row_number() OVER w AS seq, first_value(score_total) OVER w AS first_score, lag(score_total) OVER w AS prev_score
    FROM f WHERE family IS NOT NULL
    WINDOW w AS (PARTITION BY participant_id, family ORDER BY score_timestamp, source_document_id)
)
SELECT participant_id, family, CAST(seq AS INTEGER) AS seq, score_timestamp, score_total AS score,
       score_total - first_score AS change_from_baseline, score_total - prev_score AS change_from_previous
FROM s
