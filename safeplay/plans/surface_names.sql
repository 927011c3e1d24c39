-- Per surfacing code, the material class most of its rows fall in (ties: lowest).
SELECT type_code AS surface_code, surface_name FROM (
  SELECT type_code, surface_name, count(*) AS n FROM surface_rows WHERE type_code IS NOT NULL
  GROUP BY type_code, surface_name)
QUALIFY row_number() OVER (PARTITION BY type_code ORDER BY n DESC, surface_name) = 1
