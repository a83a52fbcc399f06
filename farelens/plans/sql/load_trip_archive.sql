WITH merged AS (
  SELECT 'yellow' AS fleet, 2009 AS vintage, Trip_Pickup_DateTime AS pickup_datetime,
         Trip_Dropoff_DateTime AS dropoff_datetime, Passenger_Count AS passenger_count, Trip_Distance AS trip_distance,
         Fare_Amt AS fare_amount, Tip_Amt AS tip_amount, Total_Amt AS total_amount, Payment_Type AS payment_code, copies
  FROM (SELECT *, count(*) AS copies FROM yellow_2009 GROUP BY ALL)
  UNION ALL
  SELECT 'yellow', 2011, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, tip_amount,
         total_amount, payment_type, copies
  FROM (SELECT *, count(*) AS copies FROM yellow_2011 GROUP BY ALL)
  UNION ALL
  SELECT 'yellow', vintage, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, fare_amount,
         tip_amount, total_amount, CAST(payment_type AS VARCHAR), copies
  FROM (SELECT *, count(*) AS copies FROM yellow_trips GROUP BY ALL)
  UNION ALL
  SELECT 'green', 2015, lpep_pickup_datetime, Lpep_dropoff_datetime, Passenger_count, Trip_distance, Fare_amount,
         Tip_amount, Total_amount, CAST(Payment_type AS VARCHAR), copies
  FROM (SELECT *, count(*) AS copies FROM green_2015 GROUP BY ALL)
  UNION ALL
  SELECT 'green', vintage, lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count, trip_distance, fare_amount,
         tip_amount, total_amount, CAST(payment_type AS VARCHAR), copies
  FROM (SELECT *, count(*) AS copies FROM green_trips GROUP BY ALL)
),
months(fleet, vintage, ends) AS (
  VALUES ('yellow', 2009, TIMESTAMP '2009-04-01'), ('yellow', 2011, TIMESTAMP '2011-03-01'),
         ('yellow', 2018, TIMESTAMP '2018-04-01'), ('yellow', 2020, TIMESTAMP '2020-06-01'),
         ('green', 2015, TIMESTAMP '2015-12-01'), ('green', 2017, TIMESTAMP '2017-05-01'),
         ('green', 2019, TIMESTAMP '2019-07-01'), ('green', 2020, TIMESTAMP '2020-06-01')
)
SELECT merged.*
FROM merged LEFT JOIN months USING (fleet, vintage)
WHERE dropoff_datetime >= pickup_datetime AND (ends IS NULL OR pickup_datetime < ends)
