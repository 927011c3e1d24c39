SELECT DISTINCT type_code AS surface_code, surface_name FROM surface_rows WHERE type_code IS NOT NULL
