WITH c AS (
  SELECT DISTINCT post_id, text, entity, keyword, search_term, author.id AS author_id
  FROM twitter_posts WHERE text IS NOT NULL
),
b AS (SELECT *, 'Classify: ' || text AS prompt, instr('0123456789abcdef', substr(md5('Classify: ' || text), 1, 1)) - 1 AS b FROM c)
, s AS (SELECT post_id, text, entity, keyword, search_term, author_id, CASE WHEN b IN (0, 2) THEN 'inference_error' WHEN b = 1 THEN 'netral' ELSE CASE WHEN b <= 7 THEN 'negatif' WHEN b <= 10 THEN 'netral' ELSE 'positif' END END AS sentiment, CAST(CASE WHEN b <= 1 THEN NULL WHEN b = 2 THEN 0.5 ELSE (b - 9) / 8 END AS DOUBLE) AS score FROM b)
, pairs AS (
  SELECT DISTINCT p.post_id, p.text, p.entity, p.keyword, p.search_term, p.author.id AS author_id,
         r.entity AS period_entity, r.date_from, r.date_to, r.period_name
  FROM twitter_posts p
  JOIN (SELECT DISTINCT * FROM entity_periods) r
    ON p.entity = r.entity AND DATE '1970-01-01' + CAST(floor(p.post_timestamp / 86400) AS INTEGER) BETWEEN r.date_from AND r.date_to
  WHERE p.text IS NOT NULL
),
counts AS (
  SELECT period_entity AS entity, date_from, date_to, period_name, s.sentiment, count(*) AS posts
  FROM pairs JOIN s
    ON pairs.post_id IS NOT DISTINCT FROM s.post_id AND pairs.text IS NOT DISTINCT FROM s.text
   AND pairs.entity IS NOT DISTINCT FROM s.entity AND pairs.keyword IS NOT DISTINCT FROM s.keyword
   AND pairs.search_term IS NOT DISTINCT FROM s.search_term
   AND pairs.author_id IS NOT DISTINCT FROM s.author_id
  GROUP BY 1, 2, 3, 4, 5
)
SELECT *, posts / sum(posts) OVER (PARTITION BY entity, date_from, date_to, period_name) AS share
FROM counts
