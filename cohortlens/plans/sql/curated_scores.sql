-- uses: user_docs, latest_journeys
-- Scores in mart shape: first PHQ and GAD of the first form (non-NULL values only)
-- and every scored journey, with a quality flag.
WITH forms AS (
    SELECT document_id, json_extract(j, '$.forms[0].scores') AS sc,
           regexp_replace(CASE WHEN json_type(j, '$.forms[0].date._seconds') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(j, '$.forms[0].date._seconds') END, '^\s+|\s+$', '', 'g') AS d
    FROM user_docs
    WHERE json_type(j, '$.forms[0].scores') = 'ARRAY'
),
elems AS (
    SELECT f.document_id, f.d, e.id, e.value,
           CASE WHEN json_type(e.value) = 'OBJECT' THEN json_extract_string(e.value, '$.type') END AS t
    FROM forms f, json_each(f.sc) e
),
firsts AS (
    SELECT document_id, t, any_value(d) AS d, arg_min(value, id) AS v FROM elems WHERE t IN ('PHQ', 'GAD') GROUP BY document_id, t
),
form_rows AS (
    SELECT document_id AS participant_master_id, document_id AS source_document_id, t AS score_type,
           regexp_replace(CASE WHEN json_type(v, '$.score') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(v, '$.score') END, '^\s+|\s+$', '', 'g') AS s, d,
           'FORM_INITIAL' AS score_source
    FROM firsts
),
journeys AS (
    SELECT document_name, document_id, CASE WHEN json_valid(data) THEN data END AS j FROM latest_journeys
),
journey_rows AS (
    SELECT regexp_extract(document_name, '/users/([^/]*)', 1) AS participant_master_id,
           document_id AS source_document_id,
           CASE WHEN upper(CASE WHEN json_type(j, '$.type') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.type') END)
                     IN ('GAD', 'ANXIETY') THEN 'GAD_JOURNEY'
                WHEN upper(CASE WHEN json_type(j, '$.type') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.type') END)
                     IN ('PHQ', 'DEPRESSION', 'DEPRESSAO', 'DEPRESSÃO') THEN 'PHQ_JOURNEY'
                ELSE 'OTHER_JOURNEY' END AS score_type,
           regexp_replace(CASE WHEN json_type(j, '$.score') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(j, '$.score') END, '^\s+|\s+$', '', 'g') AS s,
           regexp_replace(CASE WHEN json_type(j, '$.lastAccess._seconds') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(j, '$.lastAccess._seconds') END, '^\s+|\s+$', '', 'g') AS d,
           'JOURNEY_AGGREGATE' AS score_source
    FROM journeys
    WHERE json_type(j, '$.score') IS NOT NULL AND json_type(j, '$.score') <> 'NULL'
      AND strpos(document_name, '/users/') > 0
      AND regexp_replace(regexp_extract(document_name, '/users/([^/]*)', 1), '^\s+|\s+$', '', 'g') <> ''
),
typed AS (
    SELECT participant_master_id, source_document_id, score_type, score_source,
           CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(s AS DOUBLE)) THEN TRY_CAST(s AS DOUBLE) END AS score_value,
           CASE WHEN regexp_full_match(d, '-?[0-9]+') AND TRY_CAST(d AS BIGINT) BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(TRY_CAST(d AS BIGINT) * 1000000) END AS score_reference_date
    FROM (SELECT * FROM form_rows UNION ALL SELECT * FROM journey_rows) u
)
SELECT participant_master_id, source_document_id, 'RESOLVED_DOCUMENT' AS id_reconciliation_status, score_type,
       score_value, score_reference_date, score_source,
       CASE WHEN score_value IS NULL THEN 'FAIL' WHEN score_reference_date IS NULL THEN 'WARN' ELSE 'OK' END AS score_quality_flag
FROM typed
WHERE score_source = 'JOURNEY_AGGREGATE' OR score_value IS NOT NULL
