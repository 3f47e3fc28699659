-- uses: participant_base, curated_scores
-- Per unit key: distinct participants and mean first-form PHQ and GAD.
SELECT pb.health_unit_key,
       count(DISTINCT pb.participant_master_id) AS participants,
       avg(CASE WHEN s.score_type = 'PHQ' AND s.score_source = 'FORM_INITIAL' THEN s.score_value END) AS phq_mean,
       avg(CASE WHEN s.score_type = 'GAD' AND s.score_source = 'FORM_INITIAL' THEN s.score_value END) AS gad_mean
FROM participant_base pb
LEFT JOIN curated_scores s USING (participant_master_id)
GROUP BY pb.health_unit_key
