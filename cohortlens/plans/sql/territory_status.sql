-- uses: adherence_status
-- Non-adherent rows per territorial status.
SELECT ubs_status, count(*) AS row_count FROM adherence_status WHERE protocol_status = 'Não Aderiu' GROUP BY ubs_status
