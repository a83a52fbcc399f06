-- Volume, missing passengers, mean distance and tip, card share and late rows per fleet and vintage.
WITH rows AS (
  SELECT 'yellow' AS fleet, 2009 AS vintage, Passenger_Count AS passenger_count, Trip_Distance AS trip_distance,
         Tip_Amt AS tip_amount, Payment_Type = 'CREDIT' AS is_card,
         Trip_Pickup_DateTime < TIMESTAMPTZ '2009-03-01 00:00:00+00' AS late
  FROM yellow_2009
  UNION ALL
  SELECT 'yellow', 2011, passenger_count, trip_distance, tip_amount, payment_type = 'CRD',
         pickup_datetime < TIMESTAMPTZ '2011-02-01 00:00:00+00'
  FROM yellow_2011
  UNION ALL
  SELECT 'yellow', vintage, passenger_count, trip_distance, tip_amount, payment_type = 1,
         tpep_pickup_datetime < CASE vintage WHEN 2018 THEN TIMESTAMPTZ '2018-03-01 00:00:00+00'
                                             WHEN 2020 THEN TIMESTAMPTZ '2020-05-01 00:00:00+00' END
  FROM yellow_trips
  UNION ALL
  SELECT 'green', 2015, Passenger_count, Trip_distance, Tip_amount, Payment_type = 1,
         lpep_pickup_datetime < TIMESTAMPTZ '2015-11-01 00:00:00+00'
  FROM green_2015
  UNION ALL
  SELECT 'green', vintage, passenger_count, trip_distance, tip_amount, payment_type = 1,
         lpep_pickup_datetime < CASE vintage WHEN 2017 THEN TIMESTAMPTZ '2017-04-01 00:00:00+00'
                                             WHEN 2019 THEN TIMESTAMPTZ '2019-06-01 00:00:00+00'
                                             WHEN 2020 THEN TIMESTAMPTZ '2020-05-01 00:00:00+00' END
  FROM green_trips
)
SELECT fleet, CAST(vintage AS INTEGER) AS vintage, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS null_passengers,
       avg(CASE WHEN NOT isnan(trip_distance) THEN trip_distance END) AS mean_distance,
       avg(CASE WHEN NOT isnan(tip_amount) THEN tip_amount END) AS mean_tip,
       count(*) FILTER (WHERE is_card) / count(*) AS card_share,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows
FROM rows GROUP BY fleet, vintage
