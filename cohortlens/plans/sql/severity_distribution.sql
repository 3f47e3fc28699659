-- uses: user_bands
-- Participants per moderate-or-above band of each instrument, zero-filled.
SELECT b.instrument, b.band,
       (SELECT count(*) FROM user_bands u
        WHERE (b.instrument = 'PHQ' AND u.phq_band = b.band) OR (b.instrument = 'GAD' AND u.gad_band = b.band)) AS participants
FROM (VALUES ('PHQ', 'Moderada'), ('PHQ', 'Moderadamente grave'), ('PHQ', 'Grave'), ('GAD', 'Moderada'), ('GAD', 'Grave'))
     b(instrument, band)
