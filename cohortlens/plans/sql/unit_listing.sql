-- uses: curated_health_units
-- The unit dimension listed by city and name.
SELECT health_unit_key, ubs_city, ubs_name FROM curated_health_units
