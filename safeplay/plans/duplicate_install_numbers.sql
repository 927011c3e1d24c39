SELECT install_test_no, count(DISTINCT facility_id) AS facility_count, count(*) AS equipment_count
FROM equipment_table
WHERE install_test_no IS NOT NULL AND facility_id IS NOT NULL
GROUP BY install_test_no
HAVING count(DISTINCT facility_id) >= 2
