-- The 2015 and later green layouts on one schema.
SELECT 2015 AS vintage, Passenger_count AS passenger_count, Trip_distance AS trip_distance,
       Fare_amount AS fare_amount, Tip_amount AS tip_amount, Total_amount AS total_amount,
       Payment_type AS payment_type
FROM green_2015
UNION ALL
SELECT CAST(vintage AS INTEGER), passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type
FROM green_trips
