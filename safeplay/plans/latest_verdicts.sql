-- The whole latest verdict row per facility, with its arrival position.
SELECT * FROM staged_inspections
WHERE facility_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility_id
  ORDER BY verdict_date DESC, request_no DESC NULLS LAST, fetched_at, page_no, item_pos) = 1
