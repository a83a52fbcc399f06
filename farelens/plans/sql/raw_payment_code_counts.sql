-- Rows per raw payment spelling in the 2009 and 2011 yellow files.
WITH codes AS (
  SELECT 2009 AS vintage, Payment_Type AS payment_code, Payment_Type = 'CREDIT' AS is_card FROM yellow_2009
  UNION ALL SELECT 2011, payment_type, payment_type = 'CRD' FROM yellow_2011
)
SELECT CAST(vintage AS INTEGER) AS vintage, payment_code, CAST(count(*) AS BIGINT) AS n, any_value(is_card) AS is_card
FROM codes GROUP BY vintage, payment_code
