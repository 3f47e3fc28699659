-- uses: score_log
-- Every PHQ and GAD score, ranked newest first per participant and instrument, with context.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY participant_id, instrument
                                 ORDER BY score_timestamp DESC NULLS LAST, source_document_id DESC) AS rn
    FROM score_log WHERE instrument IN ('PHQ', 'PHQ_JOURNEY', 'GAD', 'GAD_JOURNEY')
)
SELECT participant_id, instrument, score_total AS score, score_timestamp AS data_avaliacao, score_source AS fonte,
       source_document_name AS document_path, CAST(rn AS INTEGER) AS rn,
       CASE WHEN rn = 1 THEN 'Atual' ELSE 'Histórico' END AS status,
       CASE WHEN source_document_name IS NULL OR source_document_name = '' THEN 'Vínculo não observável'
            WHEN strpos(source_document_name, 'journeys/') > 0
                 AND regexp_extract(source_document_name, 'journeys/.*?/sessions/([^/]+)', 1) <> ''
                 THEN 'Sessão ' || regexp_extract(source_document_name, 'journeys/.*?/sessions/([^/]+)', 1)
            WHEN strpos(source_document_name, 'journeys/') > 0 THEN 'Jornada'
            ELSE 'Triagem/Baseline' END AS context
FROM r
