-- uses: user_docs
-- Distinct raw spellings of the test cities.
SELECT DISTINCT json_extract_string(j, '$.organization.city') AS raw_city
FROM user_docs
WHERE json_type(j, '$.organization.city') NOT IN ('OBJECT', 'ARRAY')
  AND upper(regexp_replace(json_extract_string(j, '$.organization.city'), '^\s+|\s+$', '', 'g'))
      IN ('FAKE CITY', 'TEST', 'TESTE', 'TESTCITY', 'TESTE CITY')
