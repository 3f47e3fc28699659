-- uses: score_log
-- Current PHQ and GAD: per instrument the newest row (undated last, then document id),
-- then the larger of the screening and journey value of each family.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY participant_id, instrument
                                 ORDER BY score_timestamp DESC NULLS LAST, source_document_id DESC) AS rn
    FROM score_log
)
SELECT participant_id,
       max(CASE WHEN rn = 1 AND instrument IN ('PHQ', 'PHQ_JOURNEY') THEN score_total END) AS phq_score,
       max(CASE WHEN rn = 1 AND instrument IN ('GAD', 'GAD_JOURNEY') THEN score_total END) AS gad_score
FROM ranked
GROUP BY participant_id
