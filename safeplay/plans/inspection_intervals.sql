SELECT facility_id, verdict_date, previous_date, date_diff('day', previous_date, verdict_date)::INTEGER AS gap_days
FROM (
  SELECT facility_id, verdict_date, lag(verdict_date) OVER (PARTITION BY facility_id ORDER BY verdict_date) AS previous_date
  FROM (SELECT DISTINCT facility_id, verdict_date FROM staged_inspections WHERE facility_id IS NOT NULL))
WHERE previous_date IS NOT NULL
