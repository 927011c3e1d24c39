SELECT DISTINCT request_no, facility_id, test_type, installed_on, valid_until, passed, tested_on, agency_code,
       verdict_date, review_flag, page_no, item_pos, fetched_at
FROM inspection_items
