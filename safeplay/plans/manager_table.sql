SELECT manager_id, facility_id, manager_type FROM clean_managers
WHERE manager_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY manager_id ORDER BY facility_id, manager_type) = 1
