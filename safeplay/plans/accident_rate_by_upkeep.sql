WITH upkeep AS (
  SELECT f.facility_id, f.facility_code,
    least(coalesce((SELECT count(*) FROM staged_inspections i
                    WHERE i.facility_id = f.facility_id AND i.passed = 'N'), 0), 3)::INTEGER AS failed_verdicts
  FROM facility_table f
)
SELECT u.failed_verdicts, count(DISTINCT u.facility_id) AS facility_count, count(a.accident_id) AS accident_count,
  1000.0::DOUBLE * count(a.accident_id) / count(DISTINCT u.facility_id) AS accidents_per_1000
FROM upkeep u LEFT JOIN accident_table a ON a.facility_code = u.facility_code
GROUP BY u.failed_verdicts
