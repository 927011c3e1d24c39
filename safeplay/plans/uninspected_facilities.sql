SELECT DISTINCT facility_id, facility_code FROM clean_facilities
WHERE facility_id NOT IN (SELECT facility_id FROM staged_inspections WHERE facility_id IS NOT NULL)
