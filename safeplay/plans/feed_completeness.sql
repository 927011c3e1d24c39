WITH usable AS (
  SELECT feed, pull_id, page_no, fetched_at,
    try_cast(regexp_extract(body, '<totalCount>([^<]*)</totalCount>', 1) AS BIGINT) AS total,
    try_cast(regexp_extract(body, '<numOfRows>([^<]*)</numOfRows>', 1) AS INTEGER) AS size,
    len(regexp_extract_all(body, '<item>(.*?)</item>', 1)) AS items
  FROM feed_pages
  WHERE http_status = 200 AND rtrim(body) LIKE '%</response>'
    AND regexp_matches(body, '<totalCount>[^<]*</totalCount>')
), chosen AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY feed, pull_id, page_no ORDER BY fetched_at DESC) = 1
), pulls AS (
  SELECT p.feed, p.pull_id, max(u.total) AS total_count, max(u.size) AS page_size
  FROM (SELECT DISTINCT feed, pull_id FROM feed_pages) p
  LEFT JOIN usable u ON u.feed = p.feed AND u.pull_id = p.pull_id
  GROUP BY p.feed, p.pull_id
), counted AS (
  SELECT p.*, CASE WHEN total_count = 0 THEN 0 ELSE ceil(total_count / page_size)::INTEGER END AS expected_pages
  FROM pulls p
), received AS (
  SELECT c.feed, c.pull_id,
    count(ch.page_no) FILTER (WHERE ch.page_no BETWEEN 1 AND c.expected_pages)::INTEGER AS received_pages,
    coalesce(sum(ch.items), 0)::BIGINT AS item_count
  FROM counted c LEFT JOIN chosen ch ON ch.feed = c.feed AND ch.pull_id = c.pull_id
  GROUP BY c.feed, c.pull_id
)
SELECT c.feed, c.pull_id, c.total_count, c.page_size, c.expected_pages, r.received_pages,
  (c.expected_pages - r.received_pages)::INTEGER AS missing_pages, r.item_count,
  coalesce(c.expected_pages - r.received_pages = 0 AND r.item_count = c.total_count, false) AS complete
FROM counted c JOIN received r ON r.feed = c.feed AND r.pull_id = c.pull_id
