SELECT place_code, min(place_name) AS place_name FROM place_types GROUP BY place_code
