-- Rides per provider and shared-ride label, with each label's share of the provider's rides.
WITH labelled AS (
  SELECT CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
                                WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft'
                                ELSE hvfhs_license_num END AS provider,
         CASE WHEN SR_Flag = 1 THEN 'Shared Ride' WHEN SR_Flag <> 1 THEN 'Non Shared Ride' END AS ride_label
  FROM fhv_trips
), cross_counts AS (
  SELECT provider, ride_label, count(*) AS n FROM labelled GROUP BY provider, ride_label
)
SELECT provider, ride_label, CAST(n AS BIGINT) AS n,
       n / sum(n) OVER (PARTITION BY provider) AS provider_share
FROM cross_counts
