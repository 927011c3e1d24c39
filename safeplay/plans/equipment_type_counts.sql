SELECT f.region, e.type_code, count(*) AS equipment_count
FROM equipment_table e JOIN facility_regions f ON f.facility_id = e.facility_id
GROUP BY f.region, e.type_code
