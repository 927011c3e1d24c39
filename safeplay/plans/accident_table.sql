SELECT accident_id, accident_date, description, action_taken, cause_code, facility_code
FROM staged_accidents
WHERE starts_with(cause_code, 'R')
QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY fetched_at, page_no, item_pos) = 1
