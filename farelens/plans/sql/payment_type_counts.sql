-- Trips per payment type (null its own level) and share per fleet and vintage.
WITH rows AS (
  SELECT 'green' AS fleet, 2015 AS vintage, Payment_type AS payment_type FROM green_2015
  UNION ALL SELECT 'green', vintage, payment_type FROM green_trips
  UNION ALL SELECT 'yellow', vintage, payment_type FROM yellow_trips
), counted AS (
  SELECT fleet, CAST(vintage AS INTEGER) AS vintage, CAST(payment_type AS INTEGER) AS payment_type,
         count(*) AS n
  FROM rows GROUP BY ALL
)
SELECT fleet, vintage, payment_type, CAST(n AS BIGINT) AS n,
       n / sum(n) OVER (PARTITION BY fleet, vintage) AS share
FROM counted
