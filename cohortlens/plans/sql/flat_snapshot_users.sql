-- Distinct (user, JSON document) pairs of the flat export.
SELECT DISTINCT user_id, json_data_user FROM session_export
