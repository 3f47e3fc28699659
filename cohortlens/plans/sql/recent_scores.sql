-- uses: score_log
-- Current PHQ and GAD by recency: the newest non-NULL score of each family.
WITH fam AS (
    SELECT *, CASE WHEN instrument IN ('PHQ', 'PHQ_JOURNEY') THEN 'PHQ'
                   WHEN instrument IN ('GAD', 'GAD_JOURNEY') THEN 'GAD' END AS family
    FROM score_log
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY participant_id, family
                                 ORDER BY score_timestamp DESC NULLS LAST, source_document_id DESC) AS rn
    FROM fam WHERE family IS NOT NULL AND score_total IS NOT NULL
)
SELECT ids.participant_id,
       max(CASE WHEN r.family = 'PHQ' THEN r.score_total END) AS phq_score,
       max(CASE WHEN r.family = 'GAD' THEN r.score_total END) AS gad_score
FROM (SELECT DISTINCT participant_id FROM score_log) ids
LEFT JOIN ranked r ON r.participant_id IS NOT DISTINCT FROM ids.participant_id AND r.rn = 1
GROUP BY ids.participant_id
