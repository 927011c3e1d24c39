SELECT request_no, facility_id, verdict_date, fetched_at,
  date_diff('day', verdict_date, fetched_at::DATE)::INTEGER AS delay_days
FROM staged_inspections
WHERE fetched_at::DATE > DATE '2026-12-01' AND date_diff('day', verdict_date, fetched_at::DATE) > 30
