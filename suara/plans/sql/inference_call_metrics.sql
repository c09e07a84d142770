WITH b AS (
  SELECT instr('0123456789abcdef', substr(md5('Classify: ' || text), 1, 1)) - 1 AS b
  FROM (SELECT DISTINCT post_id AS post_id, text, entity, keyword, search_term, author.id AS author_id
  FROM twitter_posts WHERE text IS NOT NULL)
)
SELECT count(*) AS rows_in, count(*) AS rows_out, count(*) AS classify_requests,
       count(*) FILTER (WHERE b <> 0) AS extract_requests,
       count(*) FILTER (WHERE b = 0) AS failed_rows,
       count(*) FILTER (WHERE b IN (0, 2)) AS error_rows,
       CAST(0 AS DOUBLE) AS throttled_secs
FROM b
