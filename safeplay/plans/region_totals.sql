SELECT r.region, count(f.facility_id) AS facility_count
FROM region_names r LEFT JOIN facility_regions f ON f.region = r.region
GROUP BY r.region
