-- uses: user_bands
-- Unit, city, gender, current scores and bands of every adherent participant.
SELECT user_id, ubs_name, ubs_city, gender, phq_score, gad_score, phq_band, gad_band FROM user_bands
