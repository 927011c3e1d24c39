SELECT r.region, count(DISTINCT f.facility_id) AS facility_count, count(a.accident_id) AS accident_count,
  CASE WHEN count(DISTINCT f.facility_id) > 0
       THEN 1000.0::DOUBLE * count(a.accident_id) / count(DISTINCT f.facility_id) END AS accidents_per_1000
FROM region_names r
LEFT JOIN facility_regions f ON f.region = r.region
LEFT JOIN accident_table a ON a.facility_code = f.facility_code
GROUP BY r.region
