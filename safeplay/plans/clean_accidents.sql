SELECT accident_id, accident_date, description, action_taken, cause_code, facility_code FROM staged_accidents
