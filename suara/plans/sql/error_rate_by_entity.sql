WITH c AS (
  SELECT DISTINCT 'facebook' AS platform, CAST(post_id AS VARCHAR) AS post_id, text, entity,
         keyword, search_term, author.id AS author_id
  FROM facebook_posts WHERE text IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'twitter' AS platform, CAST(post_id AS VARCHAR) AS post_id, text, entity,
         keyword, search_term, author.id AS author_id
  FROM twitter_posts WHERE text IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'instagram' AS platform, CAST(post_id AS VARCHAR) AS post_id, text, entity,
         keyword, search_term, author.id AS author_id
  FROM instagram_posts WHERE text IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'tiktok' AS platform, CAST(post_id AS VARCHAR) AS post_id, text, entity,
         keyword, search_term, author.id AS author_id
  FROM tiktok_posts WHERE text IS NOT NULL AND entity IS NOT NULL AND regexp_matches(text, '(?i:' || entity || ')')
),
b AS (SELECT *, instr('0123456789abcdef', substr(md5('Classify: ' || text), 1, 1)) - 1 AS b FROM c),
s AS (SELECT platform, entity, CASE WHEN b IN (0, 2) THEN 'inference_error' WHEN b = 1 THEN 'netral' ELSE CASE WHEN b <= 7 THEN 'negatif' WHEN b <= 10 THEN 'netral' ELSE 'positif' END END AS sentiment FROM b)
SELECT platform, entity, count(*) AS rows,
       count(*) FILTER (WHERE sentiment = 'inference_error') AS error_rows,
       count(*) FILTER (WHERE sentiment = 'inference_error') / count(*) AS error_share
FROM s GROUP BY platform, entity
