WITH rows AS (
  SELECT try_cast(facility_id AS BIGINT) AS facility_id, code1, code2, name, ownership, setting, place_code,
         mandate, operation_code, page_no, item_pos, fetched_at
  FROM facility_items WHERE coalesce(regexp_full_match(facility_id, '[0-9]+'), false)
), marked AS (
  SELECT *, lag((code1, code2, name, ownership, setting, place_code, mandate, operation_code))
              OVER (PARTITION BY facility_id ORDER BY fetched_at, page_no, item_pos) AS prev
  FROM rows
), starts AS (
  SELECT * FROM marked
  WHERE prev IS NULL
     OR prev IS DISTINCT FROM (code1, code2, name, ownership, setting, place_code, mandate, operation_code)
)
SELECT facility_id,
  row_number() OVER (PARTITION BY facility_id ORDER BY fetched_at, page_no, item_pos)::INTEGER AS version_no,
  code1, code2, name, ownership, setting, place_code, mandate, operation_code,
  fetched_at AS valid_from,
  lead(fetched_at) OVER (PARTITION BY facility_id ORDER BY fetched_at, page_no, item_pos) AS valid_to,
  lead(fetched_at) OVER (PARTITION BY facility_id ORDER BY fetched_at, page_no, item_pos) IS NULL AS is_current
FROM starts
