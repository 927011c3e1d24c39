SELECT c.rank, c.place_code, n.place_name, c.facility_count FROM (
  SELECT place_code, count(*) AS facility_count,
         row_number() OVER (ORDER BY count(*) DESC, place_code) AS rank
  FROM facility_table WHERE place_code IS NOT NULL GROUP BY place_code) c
LEFT JOIN place_names n ON n.place_code = c.place_code
WHERE c.rank <= 5
