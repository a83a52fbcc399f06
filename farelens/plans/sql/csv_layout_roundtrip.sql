SELECT 'yellow_2009' AS source, 2009 AS vintage, vendor_name AS vendor, Trip_Pickup_DateTime AS pickup_datetime,
       Trip_Dropoff_DateTime AS dropoff_datetime, Passenger_Count AS passenger_count, Trip_Distance AS trip_distance,
       Rate_Code AS rate_code, CAST(store_and_forward AS VARCHAR) AS store_flag, Payment_Type AS payment_code,
       Fare_Amt AS fare_amount, surcharge AS extra, mta_tax, Tip_Amt AS tip_amount, Tolls_Amt AS tolls_amount,
       Total_Amt AS total_amount
FROM yellow_2009
UNION ALL
SELECT 'yellow_2011', 2011, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code,
       store_and_fwd_flag, payment_type, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount
FROM yellow_2011
UNION ALL
SELECT 'yellow_trips', vintage, CAST(VendorID AS VARCHAR), tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, CAST(payment_type AS VARCHAR), fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, total_amount
FROM yellow_trips
UNION ALL
SELECT 'green_2015', 2015, CAST(VendorID AS VARCHAR), lpep_pickup_datetime, Lpep_dropoff_datetime, Passenger_count,
       Trip_distance, RateCodeID, Store_and_fwd_flag, CAST(Payment_type AS VARCHAR), Fare_amount, Extra, MTA_tax,
       Tip_amount, Tolls_amount, Total_amount
FROM green_2015
UNION ALL
SELECT 'green_trips', vintage, CAST(VendorID AS VARCHAR), lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, CAST(payment_type AS VARCHAR), fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, total_amount
FROM green_trips
