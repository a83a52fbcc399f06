-- Card and cash trips of every green vintage, labelled 0 (card) or 1 (cash).
WITH rows AS (
  SELECT 2015 AS vintage, Trip_distance AS trip_distance, Passenger_count AS passenger_count,
         Payment_type AS payment_type
  FROM green_2015
  UNION ALL SELECT CAST(vintage AS INTEGER), trip_distance, passenger_count, payment_type FROM green_trips
)
SELECT vintage, trip_distance, passenger_count, payment_type, CAST(payment_type = 2 AS INTEGER) AS label
FROM rows WHERE payment_type IN (1, 2)
