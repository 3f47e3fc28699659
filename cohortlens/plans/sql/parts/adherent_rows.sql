-- uses: adherence_status
-- Adherent participant × session rows.
SELECT * FROM adherence_status WHERE protocol_status = 'Aderiu'
