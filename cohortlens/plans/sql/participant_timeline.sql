-- uses: score_log
-- Clinical score rows and distinct operational change events in one long table.
SELECT participant_id, 'clinical' AS line, instrument AS kind, score_timestamp AS event_time,
       source_document_name AS ref, score_total AS value
FROM score_log WHERE score_total IS NOT NULL AND score_timestamp IS NOT NULL
UNION ALL
SELECT CASE WHEN strpos(document_name, '/users/') > 0 THEN regexp_extract(document_name, '/users/([^/]*)', 1) END,
       'operational', 'journey_' || lower(operation), "timestamp", document_name, CAST(NULL AS DOUBLE)
FROM (SELECT DISTINCT ON (event_id) * FROM journey_changelog) j
UNION ALL
SELECT CASE WHEN strpos(document_name, '/users/') > 0 THEN regexp_extract(document_name, '/users/([^/]*)', 1) END,
       'operational', 'session_' || lower(operation), "timestamp", document_name, CAST(NULL AS DOUBLE)
FROM (SELECT DISTINCT ON (event_id) * FROM session_changelog) s
