-- uses: curated_participants, curated_health_units
-- Every curated participant with the unit name and city of its key (NULL when unmatched).
SELECT p.participant_master_id, p.health_unit_key, h.ubs_name, h.ubs_city, p.record_quality_flag, p.created_at
FROM curated_participants p
LEFT JOIN curated_health_units h ON p.health_unit_key = h.health_unit_key
