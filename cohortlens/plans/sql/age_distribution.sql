-- uses: demographics
-- Adherent participants per age band; all nine bands.
SELECT b.age_band, (SELECT count(*) FROM demographics d WHERE d.age_band = b.age_band) AS participants
FROM (VALUES ('< 18'), ('18–29'), ('30–39'), ('40–49'), ('50–59'), ('60–69'), ('70–79'), ('80+'), ('Não informado')) b(age_band)
