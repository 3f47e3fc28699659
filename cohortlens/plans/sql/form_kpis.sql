-- uses: form_cohort
-- Web-form cohort headline.
SELECT count(*) AS patients,
       count(*) FILTER (WHERE status_whatsapp = 'Habilitado') AS whatsapp_on,
       100.0 * count(*) FILTER (WHERE status_whatsapp = 'Habilitado') / nullif(count(*), 0) AS whatsapp_pct,
       count(*) FILTER (WHERE completou_form_app = 'Sim') AS form_done,
       100.0 * count(*) FILTER (WHERE completou_form_app = 'Sim') / nullif(count(*), 0) AS form_pct,
       avg(jornadas) AS mean_journeys
FROM form_cohort
