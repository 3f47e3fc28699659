-- uses: unit_summary
-- The exported rows are exactly the unit summary.
SELECT * FROM unit_summary
