SELECT manager_id, count(DISTINCT facility_id) AS facility_count, count(*) AS row_count
FROM clean_managers GROUP BY manager_id HAVING count(DISTINCT facility_id) >= 2
