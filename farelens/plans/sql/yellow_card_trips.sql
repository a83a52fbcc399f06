-- Card trips of every yellow vintage, the tip model's training rows.
SELECT 2009 AS vintage, Tip_Amt AS tip_amount, Trip_Distance AS trip_distance, Passenger_Count AS passenger_count
FROM yellow_2009 WHERE Payment_Type = 'CREDIT'
UNION ALL
SELECT 2011, tip_amount, trip_distance, passenger_count FROM yellow_2011 WHERE payment_type = 'CRD'
UNION ALL
SELECT CAST(vintage AS INTEGER), tip_amount, trip_distance, passenger_count FROM yellow_trips WHERE payment_type = 1
