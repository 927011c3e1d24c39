-- Clean equipment rows that describe safety surfacing, with their material class.
SELECT *,
  CASE WHEN suffix(type_name, '(모래)') THEN '모래'
       WHEN suffix(type_name, '(고무바닥재)') THEN '고무바닥재'
       WHEN suffix(type_name, '(포설도포바닥재)') THEN '포설도포바닥재'
       ELSE '기타바닥재' END AS surface_name
FROM staged_equipment
WHERE starts_with(type_name, '충격')
