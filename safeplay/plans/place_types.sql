SELECT DISTINCT code AS place_code, code_name AS place_name
FROM code_items
WHERE code_group = 'CID001' AND code IS NOT NULL AND code <> '' AND code_name IS NOT NULL AND code_name <> ''
