SELECT c.rank, c.surface_code, n.surface_name, c.facility_count FROM (
  SELECT surface_code, count(*) AS facility_count, row_number() OVER (ORDER BY surface_code) AS rank
  FROM facility_table WHERE surface_code IS NOT NULL GROUP BY surface_code) c
LEFT JOIN surface_names n ON n.surface_code = c.surface_code
WHERE c.rank <= 4
