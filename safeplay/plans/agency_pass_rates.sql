SELECT agency_code, test_type, count(*) AS verdict_count,
  count(*) FILTER (WHERE passed = 'Y') AS passed_count,
  count(*) FILTER (WHERE passed = 'N') AS failed_count,
  CASE WHEN count(*) FILTER (WHERE passed IN ('Y', 'N')) > 0
       THEN 100.0::DOUBLE * count(*) FILTER (WHERE passed = 'Y') / count(*) FILTER (WHERE passed IN ('Y', 'N')) END AS pass_pct
FROM staged_inspections
GROUP BY agency_code, test_type
