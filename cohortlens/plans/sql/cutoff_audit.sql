-- uses: form_users, test_record_flags, curated_participants, user_docs
-- Users before, at or after, and without a creation time; flagged after the cutoff; curated test-flag split.
WITH c AS (
    SELECT u.document_id AS user_id,
           coalesce(CASE WHEN regexp_full_match(regexp_replace(json_extract_string(j, '$.createdAt._seconds'), '^\s+|\s+$', '', 'g'), '-?[0-9]+')
                         THEN TRY_CAST(regexp_replace(json_extract_string(j, '$.createdAt._seconds'), '^\s+|\s+$', '', 'g') AS BIGINT) END,
                    CASE WHEN regexp_full_match(regexp_replace(json_extract_string(j, '$.createdAt.seconds'), '^\s+|\s+$', '', 'g'), '-?[0-9]+')
                         THEN TRY_CAST(regexp_replace(json_extract_string(j, '$.createdAt.seconds'), '^\s+|\s+$', '', 'g') AS BIGINT) END) AS secs,
           coalesce(CASE WHEN regexp_full_match(regexp_replace(json_extract_string(j, '$.createdAt._nanoseconds'), '^\s+|\s+$', '', 'g'), '-?[0-9]+')
                         THEN TRY_CAST(regexp_replace(json_extract_string(j, '$.createdAt._nanoseconds'), '^\s+|\s+$', '', 'g') AS BIGINT) END,
                    CASE WHEN regexp_full_match(regexp_replace(json_extract_string(j, '$.createdAt.nanos'), '^\s+|\s+$', '', 'g'), '-?[0-9]+')
                         THEN TRY_CAST(regexp_replace(json_extract_string(j, '$.createdAt.nanos'), '^\s+|\s+$', '', 'g') AS BIGINT) END, 0) AS nanos
    FROM user_docs u
),
t AS (
    SELECT c.user_id,
           CASE WHEN secs BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(secs * 1000000 + CAST(trunc(nanos / 1000) AS BIGINT)) END AS created_at,
           f.audit_policy
    FROM c LEFT JOIN test_record_flags f USING (user_id)
)
SELECT count(DISTINCT CASE WHEN created_at < TIMESTAMP '2026-01-28 00:00:00' THEN user_id END) AS before,
       count(DISTINCT CASE WHEN created_at >= TIMESTAMP '2026-01-28 00:00:00' THEN user_id END) AS after,
       count(DISTINCT CASE WHEN created_at IS NULL THEN user_id END) AS undated,
       count(DISTINCT CASE WHEN created_at >= TIMESTAMP '2026-01-28 00:00:00' AND audit_policy THEN user_id END) AS flagged_after,
       (SELECT count(*) FROM curated_participants WHERE is_test_record IS TRUE) AS test_true,
       (SELECT count(*) FROM curated_participants WHERE is_test_record IS FALSE) AS test_false,
       (SELECT count(*) FROM curated_participants WHERE is_test_record IS NULL) AS test_null
FROM t
