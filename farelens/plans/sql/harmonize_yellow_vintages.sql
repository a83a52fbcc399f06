-- The four yellow vintages on one schema with the raw payment text and card flag.
SELECT 2009 AS vintage, Passenger_Count AS passenger_count, Trip_Distance AS trip_distance,
       Fare_Amt AS fare_amount, Tip_Amt AS tip_amount, Total_Amt AS total_amount,
       Payment_Type AS payment_code, Payment_Type = 'CREDIT' AS is_card
FROM yellow_2009
UNION ALL
SELECT 2011, passenger_count, trip_distance, fare_amount, tip_amount, total_amount,
       payment_type, payment_type = 'CRD'
FROM yellow_2011
UNION ALL
SELECT CAST(vintage AS INTEGER), passenger_count, trip_distance, fare_amount, tip_amount, total_amount,
       CAST(payment_type AS VARCHAR), payment_type = 1
FROM yellow_trips
