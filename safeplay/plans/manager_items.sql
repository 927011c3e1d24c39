-- Items of the latest usable copy of each manager-feed page, read with regular expressions.
WITH usable AS (
  SELECT * FROM feed_pages
  WHERE feed = 'managers' AND http_status = 200 AND rtrim(body) LIKE '%</response>'
    AND regexp_matches(body, '<totalCount>[^<]*</totalCount>')
  QUALIFY row_number() OVER (PARTITION BY pull_id, page_no ORDER BY fetched_at DESC) = 1
), listed AS (
  SELECT pull_id, page_no, fetched_at, regexp_extract_all(body, '<item>(.*?)</item>', 1) AS items FROM usable
), items AS (
  SELECT pull_id, page_no, fetched_at, unnest(items) AS item,
         unnest(generate_series(0, len(items) - 1)) AS item_pos
  FROM listed WHERE len(items) > 0
)
SELECT pull_id, page_no, item_pos::INTEGER AS item_pos, fetched_at,
  CASE WHEN item LIKE '%<csSeq>%' THEN replace(replace(replace(replace(replace(regexp_extract(item, '<csSeq>(.*?)</csSeq>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') WHEN item LIKE '%<csSeq/>%' THEN '' END AS manager_id,
  CASE WHEN item LIKE '%<ciSeq>%' THEN replace(replace(replace(replace(replace(regexp_extract(item, '<ciSeq>(.*?)</ciSeq>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') WHEN item LIKE '%<ciSeq/>%' THEN '' END AS facility_id,
  CASE WHEN item LIKE '%<name17>%' THEN replace(replace(replace(replace(replace(regexp_extract(item, '<name17>(.*?)</name17>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') WHEN item LIKE '%<name17/>%' THEN '' END AS manager_type,
  CASE WHEN item LIKE '%<csStart>%' THEN replace(replace(replace(replace(replace(regexp_extract(item, '<csStart>(.*?)</csStart>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') WHEN item LIKE '%<csStart/>%' THEN '' END AS started_on,
  CASE WHEN item LIKE '%<csEnd>%' THEN replace(replace(replace(replace(replace(regexp_extract(item, '<csEnd>(.*?)</csEnd>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') WHEN item LIKE '%<csEnd/>%' THEN '' END AS ended_on
FROM items
