-- uses: form_summary
-- The exported rows are exactly the web-form summary.
SELECT * FROM form_summary
