WITH rows AS (
  SELECT try_cast(facility_id AS BIGINT) AS facility_id, code1, code2, name, ownership, setting, place_code,
         mandate, operation_code, page_no, item_pos, fetched_at
  FROM facility_items WHERE coalesce(regexp_full_match(facility_id, '[0-9]+'), false)
), last_rows AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY fetched_at DESC, page_no DESC, item_pos DESC) = 1
), stats AS (
  SELECT facility_id, min(fetched_at) AS first_seen,
    count(DISTINCT (code1, code2, name, ownership, setting, place_code, mandate, operation_code)) AS version_count
  FROM rows GROUP BY facility_id
)
SELECT l.facility_id, l.code1, l.code2, l.name, l.ownership, l.setting, l.place_code, l.mandate, l.operation_code,
       s.first_seen, l.fetched_at AS last_seen, s.version_count
FROM last_rows l JOIN stats s USING (facility_id)
