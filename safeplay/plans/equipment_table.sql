SELECT equipment_id, facility_id, asset_no, checked_by, checked_on, type_code, type_name, install_test_no
FROM staged_equipment
QUALIFY row_number() OVER (PARTITION BY equipment_id ORDER BY fetched_at, page_no, item_pos) = 1
