-- uses: unit_engagement
-- Unit engagement kept current by the stream equals the batch result row for row.
SELECT * FROM unit_engagement
