-- uses: demographics
-- Display gender, age and age band of every adherent participant.
SELECT user_id, display_gender, age, age_band FROM demographics
