SELECT c.region, c.rank::INTEGER AS rank, c.place_code, n.place_name, c.facility_count
FROM (
  SELECT region, place_code, count(*) AS facility_count,
         row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, place_code) AS rank
  FROM facility_regions WHERE region IS NOT NULL AND place_code IS NOT NULL
  GROUP BY region, place_code) c
LEFT JOIN place_names n ON n.place_code = c.place_code
WHERE c.rank <= 5
