SELECT try_cast(facility_id AS BIGINT) AS facility_id, code1, code2, name, ownership, setting, place_code,
       mandate, operation_code, page_no, item_pos, fetched_at
FROM facility_items
WHERE coalesce(regexp_full_match(facility_id, '[0-9]+'), false)
QUALIFY row_number() OVER (PARTITION BY try_cast(facility_id AS BIGINT) ORDER BY fetched_at, page_no, item_pos) = 1
