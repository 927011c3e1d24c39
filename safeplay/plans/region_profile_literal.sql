SELECT c.region,
  CASE WHEN c.private_count + c.public_count > 0
       THEN round_even(c.private_count::DOUBLE / (c.private_count + c.public_count)::DOUBLE * 100.0::DOUBLE, 0)::BIGINT END AS private_pct,
  CASE WHEN c.private_count + c.public_count > 0
       THEN round_even(c.public_count::DOUBLE / (c.private_count + c.public_count)::DOUBLE * 100.0::DOUBLE, 0)::BIGINT END AS public_pct,
  c.mandatory_count, c.non_mandatory_count, c.outdoor_count, c.indoor_count,
  (SELECT place_name FROM national_places WHERE rank = 1) AS place_1_name,
  (SELECT place_name FROM national_places WHERE rank = 2) AS place_2_name,
  (SELECT place_name FROM national_places WHERE rank = 3) AS place_3_name,
  (SELECT place_name FROM national_places WHERE rank = 4) AS place_4_name,
  (SELECT place_name FROM national_places WHERE rank = 5) AS place_5_name,
  (SELECT facility_count FROM national_places WHERE rank = 1) AS place_1_count,
  (SELECT facility_count FROM national_places WHERE rank = 2) AS place_2_count,
  (SELECT facility_count FROM national_places WHERE rank = 3) AS place_3_count,
  (SELECT facility_count FROM national_places WHERE rank = 4) AS place_4_count,
  (SELECT facility_count FROM national_places WHERE rank = 5) AS place_5_count,
  (SELECT surface_name FROM national_surfaces WHERE rank = 1) AS surface_1_name,
  (SELECT surface_name FROM national_surfaces WHERE rank = 2) AS surface_2_name,
  (SELECT surface_name FROM national_surfaces WHERE rank = 3) AS surface_3_name,
  (SELECT surface_name FROM national_surfaces WHERE rank = 4) AS surface_4_name,
  (SELECT facility_count FROM national_surfaces WHERE rank = 1) AS surface_1_count,
  (SELECT facility_count FROM national_surfaces WHERE rank = 2) AS surface_2_count,
  (SELECT facility_count FROM national_surfaces WHERE rank = 3) AS surface_3_count,
  (SELECT facility_count FROM national_surfaces WHERE rank = 4) AS surface_4_count
FROM category_counts_literal c
