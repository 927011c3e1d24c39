WITH latest AS (
  SELECT l.facility_id, l.verdict_date, l.passed,
    CASE WHEN regexp_full_match(l.valid_until, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(l.valid_until, '%Y-%m-%d')::DATE END AS valid_until
  FROM latest_verdicts l JOIN facility_table f ON f.facility_id = l.facility_id
)
SELECT facility_id, verdict_date, passed, valid_until,
  date_diff('day', valid_until, DATE '2027-01-05')::INTEGER AS days_overdue
FROM latest
WHERE passed IS DISTINCT FROM 'Y' OR valid_until IS NULL OR valid_until < DATE '2027-01-05'
