SELECT c.region, c.rank::INTEGER AS rank, c.surface_code, n.surface_name, c.facility_count
FROM (
  SELECT region, surface_code, count(*) AS facility_count,
         row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, surface_code) AS rank
  FROM facility_regions WHERE region IS NOT NULL AND surface_code IS NOT NULL
  GROUP BY region, surface_code) c
LEFT JOIN surface_names n ON n.surface_code = c.surface_code
