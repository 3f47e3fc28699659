-- uses: latest_users
-- Latest user documents with the payload rebuilt so that a repeated top-level
-- key keeps its last value; invalid JSON gives a NULL payload.
WITH kv AS (
    SELECT u.document_name, e.key, e.value, e.id
    FROM latest_users u, json_each(CASE WHEN json_valid(u.data) AND json_type(u.data) = 'OBJECT' THEN u.data END) e
),
dedup AS (
    SELECT document_name, key, arg_max(value, id) AS value FROM kv GROUP BY document_name, key
),
docs AS (
    SELECT document_name, CAST(json_group_object(key, value) AS VARCHAR) AS j FROM dedup GROUP BY document_name
)
SELECT u.document_name, u.document_id, CASE WHEN json_valid(u.data) THEN coalesce(d.j, '{}') END AS j
FROM latest_users u LEFT JOIN docs d USING (document_name)
