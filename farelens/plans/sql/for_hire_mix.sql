-- For-hire rides by recoded provider and by shared-ride label, with shares of all rides.
WITH labelled AS (
  SELECT CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
                                WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft'
                                ELSE hvfhs_license_num END AS provider,
         CASE WHEN SR_Flag = 1 THEN 'Shared Ride' WHEN SR_Flag <> 1 THEN 'Non Shared Ride' END AS ride_label
  FROM fhv_trips
), mix AS (
  SELECT 'provider' AS dimension, provider AS level, count(*) AS n FROM labelled GROUP BY provider
  UNION ALL
  SELECT 'shared_ride', ride_label, count(*) FROM labelled GROUP BY ride_label
)
SELECT dimension, level, CAST(n AS BIGINT) AS n, n / (SELECT count(*) FROM fhv_trips) AS share FROM mix
