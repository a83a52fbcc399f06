-- Typed describe of every int or double column of the six trip sources, per vintage.
WITH long AS (
  SELECT 'yellow_2009' AS source, CAST(2009 AS INTEGER) AS vintage, 'Passenger_Count' AS column_name, CAST("Passenger_Count" AS DOUBLE) AS v FROM yellow_2009
  UNION ALL
  SELECT 'yellow_2009' AS source, CAST(2009 AS INTEGER) AS vintage, 'Trip_Distance' AS column_name, CAST("Trip_Distance" AS DOUBLE) AS v FROM yellow_2009
  UNION ALL
  SELECT 'yellow_2009' AS source, CAST(2009 AS INTEGER) AS vintage, 'Rate_Code' AS column_name, CAST("Rate_Code" AS DOUBLE) AS v FROM yellow_2009
  UNION ALL
  SELECT 'yellow_2009' AS source, CAST(2009 AS INTEGER) AS vintage, 'store_and_forward' AS column_name, CAST("store_and_forward" AS DOUBLE) AS v FROM yellow_2009
  UNION ALL
  SELECT 'yellow_2009' AS source, CAST(2009 AS INTEGER) AS vintage, 'Fare_Amt' AS column_name, CAST("Fare_Amt" AS DOUBLE) AS v FROM yellow_2009
  UNION ALL
  SELECT 'yellow_2009' AS source, CAST(2009 AS INTEGER) AS vintage, 'surcharge' AS column_name, CAST("surcharge" AS DOUBLE) AS v FROM yellow_2009
  UNION ALL
  SELECT 'yellow_2009' AS source, CAST(2009 AS INTEGER) AS vintage, 'mta_tax' AS column_name, CAST("mta_tax" AS DOUBLE) AS v FROM yellow_2009
  UNION ALL
  SELECT 'yellow_2009' AS source, CAST(2009 AS INTEGER) AS vintage, 'Tip_Amt' AS column_name, CAST("Tip_Amt" AS DOUBLE) AS v FROM yellow_2009
  UNION ALL
  SELECT 'yellow_2009' AS source, CAST(2009 AS INTEGER) AS vintage, 'Tolls_Amt' AS column_name, CAST("Tolls_Amt" AS DOUBLE) AS v FROM yellow_2009
  UNION ALL
  SELECT 'yellow_2009' AS source, CAST(2009 AS INTEGER) AS vintage, 'Total_Amt' AS column_name, CAST("Total_Amt" AS DOUBLE) AS v FROM yellow_2009
  UNION ALL
  SELECT 'yellow_2011' AS source, CAST(2011 AS INTEGER) AS vintage, 'passenger_count' AS column_name, CAST("passenger_count" AS DOUBLE) AS v FROM yellow_2011
  UNION ALL
  SELECT 'yellow_2011' AS source, CAST(2011 AS INTEGER) AS vintage, 'trip_distance' AS column_name, CAST("trip_distance" AS DOUBLE) AS v FROM yellow_2011
  UNION ALL
  SELECT 'yellow_2011' AS source, CAST(2011 AS INTEGER) AS vintage, 'rate_code' AS column_name, CAST("rate_code" AS DOUBLE) AS v FROM yellow_2011
  UNION ALL
  SELECT 'yellow_2011' AS source, CAST(2011 AS INTEGER) AS vintage, 'fare_amount' AS column_name, CAST("fare_amount" AS DOUBLE) AS v FROM yellow_2011
  UNION ALL
  SELECT 'yellow_2011' AS source, CAST(2011 AS INTEGER) AS vintage, 'surcharge' AS column_name, CAST("surcharge" AS DOUBLE) AS v FROM yellow_2011
  UNION ALL
  SELECT 'yellow_2011' AS source, CAST(2011 AS INTEGER) AS vintage, 'mta_tax' AS column_name, CAST("mta_tax" AS DOUBLE) AS v FROM yellow_2011
  UNION ALL
  SELECT 'yellow_2011' AS source, CAST(2011 AS INTEGER) AS vintage, 'tip_amount' AS column_name, CAST("tip_amount" AS DOUBLE) AS v FROM yellow_2011
  UNION ALL
  SELECT 'yellow_2011' AS source, CAST(2011 AS INTEGER) AS vintage, 'tolls_amount' AS column_name, CAST("tolls_amount" AS DOUBLE) AS v FROM yellow_2011
  UNION ALL
  SELECT 'yellow_2011' AS source, CAST(2011 AS INTEGER) AS vintage, 'total_amount' AS column_name, CAST("total_amount" AS DOUBLE) AS v FROM yellow_2011
  UNION ALL
  SELECT 'yellow_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'VendorID' AS column_name, CAST("VendorID" AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT 'yellow_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'passenger_count' AS column_name, CAST("passenger_count" AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT 'yellow_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'trip_distance' AS column_name, CAST("trip_distance" AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT 'yellow_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'RatecodeID' AS column_name, CAST("RatecodeID" AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT 'yellow_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'PULocationID' AS column_name, CAST("PULocationID" AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT 'yellow_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'DOLocationID' AS column_name, CAST("DOLocationID" AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT 'yellow_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'payment_type' AS column_name, CAST("payment_type" AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT 'yellow_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'fare_amount' AS column_name, CAST("fare_amount" AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT 'yellow_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'extra' AS column_name, CAST("extra" AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT 'yellow_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'mta_tax' AS column_name, CAST("mta_tax" AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT 'yellow_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'tip_amount' AS column_name, CAST("tip_amount" AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT 'yellow_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'tolls_amount' AS column_name, CAST("tolls_amount" AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT 'yellow_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'improvement_surcharge' AS column_name, CAST("improvement_surcharge" AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT 'yellow_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'total_amount' AS column_name, CAST("total_amount" AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT 'yellow_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'congestion_surcharge' AS column_name, CAST("congestion_surcharge" AS DOUBLE) AS v FROM yellow_trips
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'VendorID' AS column_name, CAST("VendorID" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'RateCodeID' AS column_name, CAST("RateCodeID" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'Pickup_longitude' AS column_name, CAST("Pickup_longitude" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'Pickup_latitude' AS column_name, CAST("Pickup_latitude" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'Dropoff_longitude' AS column_name, CAST("Dropoff_longitude" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'Dropoff_latitude' AS column_name, CAST("Dropoff_latitude" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'Passenger_count' AS column_name, CAST("Passenger_count" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'Trip_distance' AS column_name, CAST("Trip_distance" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'Fare_amount' AS column_name, CAST("Fare_amount" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'Extra' AS column_name, CAST("Extra" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'MTA_tax' AS column_name, CAST("MTA_tax" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'Tip_amount' AS column_name, CAST("Tip_amount" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'Tolls_amount' AS column_name, CAST("Tolls_amount" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'Ehail_fee' AS column_name, CAST("Ehail_fee" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'improvement_surcharge' AS column_name, CAST("improvement_surcharge" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'Total_amount' AS column_name, CAST("Total_amount" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'Payment_type' AS column_name, CAST("Payment_type" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_2015' AS source, CAST(2015 AS INTEGER) AS vintage, 'Trip_type' AS column_name, CAST("Trip_type" AS DOUBLE) AS v FROM green_2015
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'VendorID' AS column_name, CAST("VendorID" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'RatecodeID' AS column_name, CAST("RatecodeID" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'PULocationID' AS column_name, CAST("PULocationID" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'DOLocationID' AS column_name, CAST("DOLocationID" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'passenger_count' AS column_name, CAST("passenger_count" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'trip_distance' AS column_name, CAST("trip_distance" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'fare_amount' AS column_name, CAST("fare_amount" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'extra' AS column_name, CAST("extra" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'mta_tax' AS column_name, CAST("mta_tax" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'tip_amount' AS column_name, CAST("tip_amount" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'tolls_amount' AS column_name, CAST("tolls_amount" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'ehail_fee' AS column_name, CAST("ehail_fee" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'improvement_surcharge' AS column_name, CAST("improvement_surcharge" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'total_amount' AS column_name, CAST("total_amount" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'payment_type' AS column_name, CAST("payment_type" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'trip_type' AS column_name, CAST("trip_type" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'green_trips' AS source, CAST(vintage AS INTEGER) AS vintage, 'congestion_surcharge' AS column_name, CAST("congestion_surcharge" AS DOUBLE) AS v FROM green_trips
  UNION ALL
  SELECT 'fhv_trips' AS source, CAST(2019 AS INTEGER) AS vintage, 'PULocationID' AS column_name, CAST("PULocationID" AS DOUBLE) AS v FROM fhv_trips
  UNION ALL
  SELECT 'fhv_trips' AS source, CAST(2019 AS INTEGER) AS vintage, 'DOLocationID' AS column_name, CAST("DOLocationID" AS DOUBLE) AS v FROM fhv_trips
  UNION ALL
  SELECT 'fhv_trips' AS source, CAST(2019 AS INTEGER) AS vintage, 'SR_Flag' AS column_name, CAST("SR_Flag" AS DOUBLE) AS v FROM fhv_trips
), clean AS (
  SELECT source, vintage, column_name, CASE WHEN NOT isnan(v) THEN v END AS v FROM long
)
SELECT source, vintage, column_name, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean,
       stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM clean GROUP BY source, vintage, column_name
