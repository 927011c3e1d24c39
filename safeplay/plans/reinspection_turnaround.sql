SELECT f.facility_id, f.request_no, f.verdict_date,
  (SELECT min(p.verdict_date) FROM staged_inspections p
   WHERE p.facility_id = f.facility_id AND p.passed = 'Y' AND p.verdict_date > f.verdict_date) AS next_pass_date,
  date_diff('day', f.verdict_date,
   (SELECT min(p.verdict_date) FROM staged_inspections p
    WHERE p.facility_id = f.facility_id AND p.passed = 'Y' AND p.verdict_date > f.verdict_date))::INTEGER AS days_to_pass
FROM staged_inspections f
WHERE f.facility_id IS NOT NULL AND f.passed = 'N'
