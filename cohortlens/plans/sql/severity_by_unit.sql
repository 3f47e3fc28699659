-- uses: user_bands
-- Unit × band counts at moderate or above, for units with at least one such participant.
WITH bands AS (
    SELECT * FROM (VALUES ('PHQ', 'Moderada'), ('PHQ', 'Moderadamente grave'), ('PHQ', 'Grave'),
                          ('GAD', 'Moderada'), ('GAD', 'Grave')) b(instrument, band)
),
units AS (
    SELECT DISTINCT 'PHQ' AS instrument, ubs_name FROM user_bands WHERE phq_band IN ('Moderada', 'Moderadamente grave', 'Grave')
    UNION
    SELECT DISTINCT 'GAD', ubs_name FROM user_bands WHERE gad_band IN ('Moderada', 'Grave')
)
SELECT b.instrument, un.ubs_name, b.band,
       (SELECT count(*) FROM user_bands u WHERE u.ubs_name = un.ubs_name
          AND ((b.instrument = 'PHQ' AND u.phq_band = b.band) OR (b.instrument = 'GAD' AND u.gad_band = b.band))) AS participants
FROM units un JOIN bands b ON b.instrument = un.instrument
