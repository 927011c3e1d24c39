-- Published facilities with the region their address starts with.
SELECT *,
  CASE
    WHEN starts_with(address, '서울') THEN '서울'
    WHEN starts_with(address, '강원') THEN '강원'
    WHEN starts_with(address, '경기') THEN '경기'
    WHEN starts_with(address, '인천') THEN '인천'
    WHEN starts_with(address, '세종') THEN '세종'
    WHEN starts_with(address, '대전') THEN '대전'
    WHEN starts_with(address, '대구') THEN '대구'
    WHEN starts_with(address, '부산') THEN '부산'
    WHEN starts_with(address, '울산') THEN '울산'
    WHEN starts_with(address, '광주') THEN '광주'
    WHEN starts_with(address, '제주') THEN '제주'
    WHEN starts_with(address, '경북') THEN '경북'
    WHEN starts_with(address, '경상북도') THEN '경북'
    WHEN starts_with(address, '경남') THEN '경남'
    WHEN starts_with(address, '경상남도') THEN '경남'
    WHEN starts_with(address, '충북') THEN '충북'
    WHEN starts_with(address, '충청북도') THEN '충북'
    WHEN starts_with(address, '충남') THEN '충남'
    WHEN starts_with(address, '충청남도') THEN '충남'
    WHEN starts_with(address, '전북') THEN '전북'
    WHEN starts_with(address, '전라북도') THEN '전북'
    WHEN starts_with(address, '전남') THEN '전남'
    WHEN starts_with(address, '전라남도') THEN '전남'
  END AS region
FROM facility_table
