-- Kept facility rows: first arrival per integer serial, then the lowest serial per normalised code.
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
), coded AS (
  SELECT *,
    (CASE WHEN regexp_full_match(code1, '[0-9]+') THEN coalesce(nullif(ltrim(code1, '0'), ''), '0') ELSE code1 END)
    || '-' ||
    (CASE WHEN regexp_full_match(code2, '[0-9]+') THEN coalesce(nullif(ltrim(code2, '0'), ''), '0') ELSE code2 END)
    AS facility_code,
    code1 || '-' || code2 AS literal_code
  FROM first_seen
)
SELECT * FROM coded
QUALIFY row_number() OVER (PARTITION BY facility_code ORDER BY facility_id) = 1
