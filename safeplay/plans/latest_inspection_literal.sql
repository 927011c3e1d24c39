SELECT f.facility_id, f.review_flag, m.verdict_date
FROM (SELECT DISTINCT facility_id, review_flag FROM staged_inspections WHERE facility_id IS NOT NULL) f
JOIN (SELECT facility_id, max(verdict_date) AS verdict_date FROM staged_inspections
      WHERE facility_id IS NOT NULL GROUP BY facility_id) m USING (facility_id)
