-- uses: adherent_participants
-- One row per adherent participant (alias used by the per-user reports).
SELECT * FROM adherent_participants
