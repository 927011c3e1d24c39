SELECT f.region, a.cause_code, count(*) AS accident_count
FROM accident_table a LEFT JOIN facility_regions f ON f.facility_code = a.facility_code
GROUP BY f.region, a.cause_code
