SELECT f.region, year(i.verdict_date)::INTEGER AS year, count(*) AS verdict_count,
  count(*) FILTER (WHERE i.passed = 'Y') AS passed_count,
  count(*) FILTER (WHERE i.passed = 'N') AS failed_count,
  CASE WHEN count(*) FILTER (WHERE i.passed IN ('Y', 'N')) > 0
       THEN 100.0::DOUBLE * count(*) FILTER (WHERE i.passed = 'Y') / count(*) FILTER (WHERE i.passed IN ('Y', 'N')) END AS pass_pct
FROM staged_inspections i JOIN facility_regions f ON f.facility_id = i.facility_id
WHERE f.region IS NOT NULL
GROUP BY 1, 2
