SELECT setting, surface_code, count(*) AS facility_count FROM facility_table GROUP BY setting, surface_code
