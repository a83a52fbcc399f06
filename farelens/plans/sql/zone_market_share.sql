-- June 2019 rides per pickup zone and provider, with the provider's share of the zone.
WITH rides AS (
  SELECT PULocationID, 'Green cab' AS provider, lpep_pickup_datetime AS pickup FROM green_trips
  UNION ALL
  SELECT PULocationID,
         CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
              WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' ELSE hvfhs_license_num END,
         pickup_datetime
  FROM fhv_trips
)
SELECT PULocationID, provider, CAST(count(*) AS BIGINT) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY PULocationID) AS zone_share
FROM rides
WHERE pickup >= TIMESTAMP '2019-06-01' AND pickup < TIMESTAMP '2019-07-01'
GROUP BY PULocationID, provider
