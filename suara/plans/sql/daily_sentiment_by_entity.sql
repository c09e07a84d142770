WITH c AS (
  SELECT DISTINCT post_id, text, entity, keyword, search_term, author.id AS author_id
  FROM twitter_posts WHERE text IS NOT NULL
),
b AS (SELECT *, 'Classify: ' || text AS prompt, instr('0123456789abcdef', substr(md5('Classify: ' || text), 1, 1)) - 1 AS b FROM c)
, s AS (SELECT post_id, text, entity, keyword, search_term, author_id, CASE WHEN b IN (0, 2) THEN 'inference_error' WHEN b = 1 THEN 'netral' ELSE CASE WHEN b <= 7 THEN 'negatif' WHEN b <= 10 THEN 'netral' ELSE 'positif' END END AS sentiment, CAST(CASE WHEN b <= 1 THEN NULL WHEN b = 2 THEN 0.5 ELSE (b - 9) / 8 END AS DOUBLE) AS score FROM b)
, days AS (
  SELECT post_id, text, entity, keyword, search_term, author.id AS author_id,
         min(DATE '1970-01-01' + CAST(floor(post_timestamp / 86400) AS INTEGER)) AS post_date
  FROM twitter_posts WHERE text IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT s.entity, d.post_date, s.sentiment, count(*) AS posts
FROM s JOIN days d
  ON d.post_id IS NOT DISTINCT FROM s.post_id AND d.text IS NOT DISTINCT FROM s.text
 AND d.entity IS NOT DISTINCT FROM s.entity AND d.keyword IS NOT DISTINCT FROM s.keyword
 AND d.search_term IS NOT DISTINCT FROM s.search_term AND d.author_id IS NOT DISTINCT FROM s.author_id
GROUP BY 1, 2, 3
