-- uses: participant_base, curated_journeys, curated_sessions, curated_scores
-- Per city (NULL included) and overall: the participant funnel, quality and mean days to app,
-- the weighted mean taken over the joined participant × session × journey × score rows.
WITH joined AS (
    SELECT pb.participant_master_id, pb.ubs_city, pb.record_quality_flag, pb.created_at,
           s.session_number, s.session_status, s.session_document_id,
           j.journey_status, sc.score_type, sc.score_source
    FROM participant_base pb
    LEFT JOIN curated_sessions s USING (participant_master_id)
    LEFT JOIN curated_journeys j USING (participant_master_id)
    LEFT JOIN curated_scores sc USING (participant_master_id)
),
fj AS (
    SELECT pb.participant_master_id,
           date_diff('day', CAST(pb.created_at AS DATE), CAST(min(j.journey_updated_at) AS DATE)) AS days
    FROM participant_base pb JOIN curated_journeys j USING (participant_master_id)
    GROUP BY pb.participant_master_id, pb.created_at
),
rows AS (
    SELECT joined.*, fj.days FROM joined LEFT JOIN fj USING (participant_master_id)
),
per_scope AS (
    SELECT 'CITY' AS scope_type, ubs_city AS scope_key, * EXCLUDE (ubs_city) FROM rows
    UNION ALL
    SELECT 'GLOBAL', 'GLOBAL', * EXCLUDE (ubs_city) FROM rows
),
plain AS (
    SELECT scope_type, scope_key, avg(days) AS mean_days_unweighted
    FROM (SELECT DISTINCT scope_type, scope_key, participant_master_id, days FROM per_scope) d
    GROUP BY scope_type, scope_key
),
agg AS (
    SELECT scope_type, scope_key,
           count(DISTINCT participant_master_id) AS participants,
           count(DISTINCT CASE WHEN session_number >= 1 THEN participant_master_id END) AS baseline,
           count(DISTINCT CASE WHEN score_type IN ('PHQ', 'GAD') AND score_source = 'FORM_INITIAL' THEN participant_master_id END) AS eligible,
           count(DISTINCT CASE WHEN journey_status = 'ACTIVE' THEN participant_master_id END) AS active,
           count(DISTINCT CASE WHEN journey_status = 'INACTIVE' THEN participant_master_id END) AS abandoned,
           count(DISTINCT CASE WHEN session_status = 'OVERDUE' THEN session_document_id END) AS overdue_sessions,
           count(DISTINCT CASE WHEN record_quality_flag = 'OK' THEN participant_master_id END) AS quality_ok,
           count(DISTINCT CASE WHEN score_source = 'FORM_INITIAL' THEN participant_master_id END) AS with_score,
           avg(days) AS mean_days_to_app
    FROM per_scope GROUP BY scope_type, scope_key
)
SELECT a.scope_type, a.scope_key, participants, baseline, eligible, active, abandoned, overdue_sessions,
       quality_ok, 100.0 * quality_ok / nullif(participants, 0) AS pct_quality_ok,
       with_score, 100.0 * with_score / nullif(participants, 0) AS pct_with_score,
       mean_days_to_app, p.mean_days_unweighted
FROM agg a JOIN plain p ON a.scope_type = p.scope_type AND a.scope_key IS NOT DISTINCT FROM p.scope_key
