-- Trips, tipped trips, mean tip and mean tip-to-fare ratio per fleet, vintage and payment class.
WITH rows AS (
  SELECT 'yellow' AS fleet, 2009 AS vintage, Fare_Amt AS fare, Tip_Amt AS tip, Payment_Type = 'CREDIT' AS is_card
  FROM yellow_2009
  UNION ALL SELECT 'yellow', 2011, fare_amount, tip_amount, payment_type = 'CRD' FROM yellow_2011
  UNION ALL SELECT 'yellow', vintage, fare_amount, tip_amount, payment_type = 1 FROM yellow_trips
  UNION ALL SELECT 'green', 2015, Fare_amount, Tip_amount, Payment_type = 1 FROM green_2015
  UNION ALL SELECT 'green', vintage, fare_amount, tip_amount, payment_type = 1 FROM green_trips
), classed AS (
  SELECT fleet, CAST(vintage AS INTEGER) AS vintage,
         CASE WHEN is_card THEN 'card' WHEN NOT is_card THEN 'other' ELSE 'missing' END AS payment_class,
         fare, CASE WHEN NOT isnan(tip) THEN tip END AS tip
  FROM rows
)
SELECT fleet, vintage, payment_class, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE tip > 0) AS BIGINT) AS tipped, avg(tip) AS mean_tip,
       avg(CASE WHEN fare > 0 THEN tip / fare END) AS mean_tip_rate
FROM classed GROUP BY fleet, vintage, payment_class
