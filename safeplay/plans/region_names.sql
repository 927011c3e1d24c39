-- The 17 regions.
SELECT * FROM (VALUES
  ('서울'),
  ('강원'),
  ('경기'),
  ('인천'),
  ('세종'),
  ('대전'),
  ('대구'),
  ('부산'),
  ('울산'),
  ('광주'),
  ('제주'),
  ('경북'),
  ('경남'),
  ('충북'),
  ('충남'),
  ('전북'),
  ('전남')
) t(region)
