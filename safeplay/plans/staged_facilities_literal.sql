-- As staged_facilities, but the one-serial-per-code step uses the code text as sent.
WITH kept AS (
  SELECT try_cast(facility_id AS BIGINT) AS facility_id, code1, code2, name, ownership, setting,
         place_code, mandate, operation_code, page_no, item_pos, fetched_at
  FROM facility_items
  WHERE coalesce(regexp_full_match(facility_id, '[0-9]+'), false)
    AND code1 IS NOT NULL AND code2 IS NOT NULL AND name IS NOT NULL AND ownership IS NOT NULL
    AND setting IS NOT NULL AND place_code IS NOT NULL AND mandate IS NOT NULL AND operation_code IS NOT NULL
), first_seen AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY fetched_at, page_no, item_pos) = 1
)
SELECT *, code1 || '-' || code2 AS facility_code FROM first_seen
QUALIFY row_number() OVER (PARTITION BY code1 || '-' || code2 ORDER BY facility_id) = 1
