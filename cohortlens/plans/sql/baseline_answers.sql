-- uses: user_docs
-- Per user document: the first answer to ms4, psychtr and psychhosp in the first baseline.
WITH a AS (
    SELECT u.document_id, e.id, e.value,
           CASE WHEN json_type(e.value) = 'OBJECT' THEN json_extract_string(e.value, '$.variable') END AS v
    FROM user_docs u, json_each(CASE WHEN json_type(u.j, '$.baseline[0].answers') = 'ARRAY'
                                     THEN json_extract(u.j, '$.baseline[0].answers') END) e
),
firsts AS (
    SELECT document_id, v, arg_min(value, id) AS answer FROM a WHERE v IN ('ms4', 'psychtr', 'psychhosp') GROUP BY document_id, v
),
vals AS (
    SELECT document_id, v,
           CASE WHEN json_type(answer, '$.value') IN ('OBJECT', 'ARRAY') THEN NULL
                ELSE json_extract_string(answer, '$.value') END AS value
    FROM firsts
)
SELECT u.document_id AS user_id,
       max(CASE WHEN v.v = 'ms4' THEN v.value END) AS baseline_ms4,
       max(CASE WHEN v.v = 'psychtr' THEN v.value END) AS baseline_psychtr,
       max(CASE WHEN v.v = 'psychhosp' THEN v.value END) AS baseline_psychhosp
FROM user_docs u LEFT JOIN vals v USING (document_id)
GROUP BY u.document_name, u.document_id
