-- uses: adherent_rows
-- Distinct (city, unit) of adherent rows.
SELECT DISTINCT ubs_city, ubs_name FROM adherent_rows
