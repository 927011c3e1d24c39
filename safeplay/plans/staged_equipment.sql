SELECT try_cast(equipment_id AS BIGINT) AS equipment_id, try_cast(facility_id AS BIGINT) AS facility_id,
  nullif(asset_no, '') AS asset_no, nullif(checked_by, '') AS checked_by, nullif(checked_on, '') AS checked_on,
  nullif(type_code, '') AS type_code, nullif(type_name, '') AS type_name,
  nullif(install_test_no, '') AS install_test_no, fetched_at, page_no, item_pos
FROM equipment_items
WHERE coalesce(regexp_full_match(equipment_id, '[0-9]+'), false)
  AND coalesce(regexp_full_match(facility_id, '[0-9]+'), false)
