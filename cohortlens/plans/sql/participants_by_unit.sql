-- uses: adherent_users
-- Adherent participants per unit name.
SELECT ubs_name, count(*) AS participants FROM adherent_users GROUP BY ubs_name
