SELECT f.place_code, count(DISTINCT f.facility_id) AS facility_count, count(e.equipment_id) AS equipment_count,
  count(e.equipment_id)::DOUBLE / count(DISTINCT f.facility_id) AS avg_equipment
FROM facility_table f LEFT JOIN equipment_table e ON e.facility_id = f.facility_id
GROUP BY f.place_code
