-- Latest live version of every document of the journeys change log: the newest event
-- by timestamp, then event id as text; documents whose newest event is a DELETE are gone.
SELECT document_name, document_id, "timestamp", event_id, operation, data
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY document_name ORDER BY "timestamp" DESC, event_id DESC) AS rn
    FROM journey_changelog
) ranked
WHERE rn = 1 AND operation <> 'DELETE'
