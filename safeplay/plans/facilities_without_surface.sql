SELECT c.facility_id, c.facility_code, count(e.equipment_id) AS equipment_rows
FROM (SELECT DISTINCT facility_id, facility_code FROM clean_facilities) c
LEFT JOIN staged_equipment e ON e.facility_id = c.facility_id
WHERE c.facility_id IN (SELECT facility_id FROM latest_verdicts)
  AND c.facility_id NOT IN (SELECT facility_id FROM surface_rows)
GROUP BY c.facility_id, c.facility_code
