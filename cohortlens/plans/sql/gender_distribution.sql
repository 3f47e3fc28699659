-- uses: adherent_users
-- Adherent participants per display gender.
SELECT CASE gender WHEN 'FEMININO' THEN 'Feminino' WHEN 'MASCULINO' THEN 'Masculino' WHEN 'OUTRO' THEN 'Outro'
            ELSE 'Não informado' END AS display_gender,
       count(*) AS participants
FROM adherent_users GROUP BY 1
