-- Every for-hire ride with its provider name and ride label.
SELECT *,
       CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
                              WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft'
                              ELSE hvfhs_license_num END AS provider,
       CASE WHEN SR_Flag = 1 THEN 'Shared Ride' WHEN SR_Flag <> 1 THEN 'Non Shared Ride' END AS ride_label
FROM fhv_trips
