SELECT request_no, facility_id, test_type, installed_on, valid_until, passed, tested_on, agency_code,
       verdict_date, review_flag
FROM staged_inspections
