SELECT r.region,
  count(f.facility_id) FILTER (WHERE f.ownership = '민간') AS private_count,
  count(f.facility_id) FILTER (WHERE f.ownership = '공공') AS public_count,
  count(f.facility_id) FILTER (WHERE f.mandate = '의무') AS mandatory_count,
  count(f.facility_id) FILTER (WHERE f.mandate = '비의무') AS non_mandatory_count,
  count(f.facility_id) FILTER (WHERE f.setting = '실외') AS outdoor_count,
  count(f.facility_id) FILTER (WHERE f.setting = '실내') AS indoor_count
FROM region_names r LEFT JOIN facility_regions f ON f.region = r.region
GROUP BY r.region
