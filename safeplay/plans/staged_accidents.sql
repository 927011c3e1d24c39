-- Accidents once per arrival position, with a facility code whose parts are digits only.
SELECT try_cast(accident_id AS BIGINT) AS accident_id,
  nullif(accident_date, '') AS accident_date,
  nullif(regexp_replace(description, '[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '') AS description,
  nullif(regexp_replace(action_taken, '[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '') AS action_taken,
  nullif(cause_code, '') AS cause_code,
  coalesce(nullif(ltrim(code1, '0'), ''), '0') || '-' || coalesce(nullif(ltrim(code2, '0'), ''), '0') AS facility_code,
  fetched_at, page_no, item_pos
FROM (SELECT DISTINCT * FROM accident_items) a
WHERE code1 IS NOT NULL
  AND coalesce(regexp_full_match(accident_id, '[0-9]+'), false)
  AND coalesce(regexp_full_match(code1, '[0-9]+'), false)
  AND coalesce(regexp_full_match(code2, '[0-9]+'), false)
