-- uses: user_docs, latest_journeys
-- Score log in dashboard shape: two screening rows per user whose first form has a
-- scores array (NULL totals kept) plus every journey whose score is present.
WITH forms AS (
    SELECT document_id, document_name, json_extract(j, '$.forms[0].scores') AS sc,
           regexp_replace(CASE WHEN json_type(j, '$.forms[0].date._seconds') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(j, '$.forms[0].date._seconds') END, '^\s+|\s+$', '', 'g') AS d
    FROM user_docs
    WHERE json_type(j, '$.forms[0].scores') = 'ARRAY'
),
elems AS (
    SELECT f.document_id, e.id, e.value,
           CASE WHEN json_type(e.value) = 'OBJECT' THEN json_extract_string(e.value, '$.type') END AS t
    FROM forms f, json_each(f.sc) e
),
firsts AS (
    SELECT document_id, t, arg_min(value, id) AS v FROM elems WHERE t IN ('PHQ', 'GAD') GROUP BY document_id, t
),
user_rows AS (
    SELECT f.document_id AS participant_id, 'users_raw_latest' AS score_source, i.instrument,
           regexp_replace(CASE WHEN json_type(x.v, '$.score') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(x.v, '$.score') END, '^\s+|\s+$', '', 'g') AS s,
           f.d, f.document_id AS source_document_id, f.document_name AS source_document_name
    FROM forms f
    CROSS JOIN (VALUES ('PHQ'), ('GAD')) i(instrument)
    LEFT JOIN firsts x ON x.document_id = f.document_id AND x.t = i.instrument
),
journeys AS (
    SELECT document_name, document_id, CASE WHEN json_valid(data) THEN data END AS j FROM latest_journeys
),
journey_rows AS (
    SELECT CASE WHEN strpos(document_name, 'documents/users/') > 0
                THEN regexp_extract(document_name, 'documents/users/([^/]*)', 1) END AS participant_id,
           'journeys_raw_latest' AS score_source,
           CASE WHEN upper(CASE WHEN json_type(j, '$.type') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.type') END)
                     IN ('GAD', 'ANXIETY') THEN 'GAD_JOURNEY'
                WHEN upper(CASE WHEN json_type(j, '$.type') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.type') END)
                     IN ('PHQ', 'DEPRESSION', 'DEPRESSAO', 'DEPRESSÃO') THEN 'PHQ_JOURNEY'
                ELSE 'OTHER_JOURNEY' END AS instrument,
           regexp_replace(CASE WHEN json_type(j, '$.score') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(j, '$.score') END, '^\s+|\s+$', '', 'g') AS s,
           regexp_replace(CASE WHEN json_type(j, '$.lastAccess._seconds') IN ('OBJECT', 'ARRAY') THEN NULL
                               ELSE json_extract_string(j, '$.lastAccess._seconds') END, '^\s+|\s+$', '', 'g') AS d,
           document_id AS source_document_id, document_name AS source_document_name
    FROM journeys
    WHERE json_type(j, '$.score') IS NOT NULL AND json_type(j, '$.score') <> 'NULL'
)
SELECT participant_id, score_source, instrument,
       CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(s AS DOUBLE)) THEN TRY_CAST(s AS DOUBLE) END AS score_total,
       CASE WHEN regexp_full_match(d, '-?[0-9]+') AND TRY_CAST(d AS BIGINT) BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(TRY_CAST(d AS BIGINT) * 1000000) END AS score_timestamp,
       source_document_id, source_document_name, 'd2_v1' AS score_rule_version
FROM (SELECT * FROM user_rows UNION ALL SELECT * FROM journey_rows) u
