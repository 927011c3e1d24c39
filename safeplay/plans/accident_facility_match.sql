SELECT a.accident_id, a.facility_code, f.facility_id, f.region, f.facility_id IS NOT NULL AS matched
FROM staged_accidents a LEFT JOIN facility_regions f ON f.facility_code = a.facility_code
