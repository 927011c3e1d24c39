SELECT f.setting, count(DISTINCT f.facility_id) AS facility_count, count(a.accident_id) AS accident_count,
  1000.0::DOUBLE * count(a.accident_id) / count(DISTINCT f.facility_id) AS accidents_per_1000
FROM facility_table f LEFT JOIN accident_table a ON a.facility_code = f.facility_code
GROUP BY f.setting
