-- uses: adherent_users
-- Adherent participants with dashboard severity bands (upper bounds; missing is N/D).
SELECT *,
       CASE WHEN phq_score IS NULL OR isnan(phq_score) THEN 'N/D' WHEN phq_score <= 4 THEN 'Sem depressão'
            WHEN phq_score <= 9 THEN 'Leve' WHEN phq_score <= 14 THEN 'Moderada'
            WHEN phq_score <= 19 THEN 'Moderadamente grave' ELSE 'Grave' END AS phq_band,
       CASE WHEN gad_score IS NULL OR isnan(gad_score) THEN 'N/D' WHEN gad_score <= 4 THEN 'Mínima'
            WHEN gad_score <= 9 THEN 'Leve' WHEN gad_score <= 14 THEN 'Moderada' ELSE 'Grave' END AS gad_band
FROM adherent_users
