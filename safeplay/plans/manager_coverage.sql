SELECT r.region, count(DISTINCT f.facility_id) AS facility_count,
  count(DISTINCT f.facility_id) FILTER (WHERE m.manager_id IS NOT NULL) AS managed_count,
  count(DISTINCT m.manager_id) AS manager_count
FROM region_names r
LEFT JOIN facility_regions f ON f.region = r.region
LEFT JOIN clean_managers m ON m.facility_id = f.facility_id
GROUP BY r.region
