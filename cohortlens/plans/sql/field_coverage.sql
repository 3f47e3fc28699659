-- uses: latest_users
-- Per JSON path of the user document: documents holding a non-null value, and a scalar one.
WITH d AS (SELECT CASE WHEN json_valid(data) THEN data END AS j FROM latest_users),
p AS (
    SELECT * FROM (VALUES ('createdAt._seconds'), ('organization.id'), ('organization.city'), ('source'),
                          ('isTestUser'), ('invalid'), ('whatsapp.authorizedNotifications'), ('forms[0].scores')) v(path)
)
SELECT p.path,
       count(*) FILTER (WHERE json_type(d.j, '$.' || p.path) IS NOT NULL AND json_type(d.j, '$.' || p.path) <> 'NULL') AS present,
       count(*) FILTER (WHERE json_type(d.j, '$.' || p.path) NOT IN ('NULL', 'OBJECT', 'ARRAY')) AS scalar
FROM p CROSS JOIN d
GROUP BY p.path
