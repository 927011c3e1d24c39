SELECT 'facilities' AS feed, NULL::BIGINT AS pull_id, page_no, item_pos, fetched_at,
  CASE WHEN NOT coalesce(regexp_full_match(facility_id, '[0-9]+'), false) THEN 'bad_id' ELSE 'missing_required' END AS reason
FROM (SELECT DISTINCT * FROM facility_items) f
WHERE NOT coalesce(regexp_full_match(facility_id, '[0-9]+'), false)
   OR code1 IS NULL OR code2 IS NULL OR name IS NULL OR ownership IS NULL OR setting IS NULL
   OR place_code IS NULL OR mandate IS NULL OR operation_code IS NULL
UNION ALL
SELECT DISTINCT 'equipment', NULL::BIGINT, page_no, item_pos, fetched_at, 'bad_id'
FROM equipment_items
WHERE NOT (coalesce(regexp_full_match(equipment_id, '[0-9]+'), false) AND coalesce(regexp_full_match(facility_id, '[0-9]+'), false))
UNION ALL
SELECT DISTINCT 'inspections', NULL::BIGINT, page_no, item_pos, fetched_at, 'bad_date'
FROM inspection_items
WHERE request_no IS NOT NULL AND verdict_date IS NOT NULL AND verdict_date <> ''
  AND (CASE
        WHEN regexp_full_match(verdict_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(verdict_date, '%Y-%m-%d')::DATE
        WHEN regexp_full_match(verdict_date, '[0-9]{8}') THEN try_strptime(verdict_date, '%Y%m%d')::DATE
        WHEN regexp_full_match(verdict_date, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') THEN try_strptime(verdict_date, '%Y.%m.%d')::DATE
      END) IS NULL
UNION ALL
SELECT DISTINCT 'accidents', NULL::BIGINT, page_no, item_pos, fetched_at, 'bad_id'
FROM accident_items
WHERE code1 IS NOT NULL
  AND NOT (coalesce(regexp_full_match(accident_id, '[0-9]+'), false) AND coalesce(regexp_full_match(code1, '[0-9]+'), false)
           AND coalesce(regexp_full_match(code2, '[0-9]+'), false))
UNION ALL
SELECT 'managers', pull_id, page_no, item_pos, fetched_at, 'bad_id'
FROM manager_items
WHERE NOT (coalesce(regexp_full_match(manager_id, '[0-9]+'), false) AND coalesce(regexp_full_match(facility_id, '[0-9]+'), false))
