SELECT DISTINCT code AS operation_code, code_name AS operation_name
FROM code_items
WHERE code_group = 'CID002' AND code IS NOT NULL AND code <> '' AND code_name IS NOT NULL AND code_name <> ''
