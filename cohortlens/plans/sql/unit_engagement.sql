-- uses: participant_base, curated_journeys, curated_sessions
-- Per unit key: distinct participants, quality, baseline, recent activity, overdue,
-- abandonment and completed journeys, joined then aggregated (as-of date 2026-05-13).
WITH jb AS (
    SELECT pb.health_unit_key, j.* FROM curated_journeys j JOIN participant_base pb USING (participant_master_id)
),
sb AS (
    SELECT pb.health_unit_key, s.* FROM curated_sessions s JOIN participant_base pb USING (participant_master_id)
),
a AS (
    SELECT health_unit_key, count(DISTINCT participant_master_id) AS participants,
           count(DISTINCT CASE WHEN record_quality_flag = 'OK' THEN participant_master_id END) AS quality_ok
    FROM participant_base GROUP BY health_unit_key
),
b AS (
    SELECT health_unit_key,
           count(DISTINCT CASE WHEN session_number >= 1 THEN participant_master_id END) AS baseline_done,
           count(DISTINCT CASE WHEN session_status = 'OVERDUE' THEN session_document_id END) AS overdue_sessions,
           count(DISTINCT CASE WHEN session_status = 'OVERDUE' THEN participant_master_id END) AS overdue_participants
    FROM sb GROUP BY health_unit_key
),
c AS (
    SELECT health_unit_key,
           count(DISTINCT CASE WHEN journey_status = 'ACTIVE'
                                AND (journey_updated_at IS NULL OR CAST(journey_updated_at AS DATE) >= DATE '2026-05-06')
                               THEN participant_master_id END) AS active,
           count(DISTINCT CASE WHEN journey_status = 'INACTIVE' THEN participant_master_id END) AS abandoned
    FROM jb GROUP BY health_unit_key
),
detail AS (
    SELECT j.health_unit_key, j.participant_master_id, j.journey_id,
           coalesce(max(CASE WHEN s.is_completed THEN s.session_number END), 0) AS max_completed,
           max(j.last_session_number) AS expected
    FROM jb j LEFT JOIN sb s ON s.participant_master_id = j.participant_master_id AND s.journey_id = j.journey_id
    GROUP BY j.health_unit_key, j.participant_master_id, j.journey_id
),
d AS (
    SELECT health_unit_key,
           count(DISTINCT CASE WHEN expected > 0 AND max_completed >= expected
                               THEN participant_master_id || '#' || journey_id END) AS completed_journeys
    FROM detail GROUP BY health_unit_key
)
SELECT a.health_unit_key, a.participants, a.quality_ok,
       100.0 * a.quality_ok / nullif(a.participants, 0) AS pct_quality_ok,
       coalesce(b.baseline_done, 0) AS baseline_done,
       coalesce(c.active, 0) AS active,
       coalesce(b.overdue_sessions, 0) AS overdue_sessions,
       coalesce(b.overdue_participants, 0) AS overdue_participants,
       coalesce(c.abandoned, 0) AS abandoned,
       coalesce(d.completed_journeys, 0) AS completed_journeys
FROM a
LEFT JOIN b USING (health_unit_key)
LEFT JOIN c USING (health_unit_key)
LEFT JOIN d USING (health_unit_key)
