SELECT DISTINCT code AS cause_code, code_name AS cause_name
FROM code_items
WHERE code_group = 'CID022' AND code IS NOT NULL AND code <> '' AND code_name IS NOT NULL AND code_name <> ''
