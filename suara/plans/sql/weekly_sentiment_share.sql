WITH c AS (
  SELECT 'facebook' AS platform, CAST(post_id AS VARCHAR) AS post_id, text, entity, keyword,
         search_term, author.id AS author_id, min(DATE '1970-01-01' + CAST(floor(post_timestamp / 86400) AS INTEGER)) AS first_day
  FROM facebook_posts WHERE text IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5, 6, 7
  UNION ALL
  SELECT 'twitter' AS platform, CAST(post_id AS VARCHAR) AS post_id, text, entity, keyword,
         search_term, author.id AS author_id, min(DATE '1970-01-01' + CAST(floor(post_timestamp / 86400) AS INTEGER)) AS first_day
  FROM twitter_posts WHERE text IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5, 6, 7
  UNION ALL
  SELECT 'instagram' AS platform, CAST(post_id AS VARCHAR) AS post_id, text, entity, keyword,
         search_term, author.id AS author_id, min(DATE '1970-01-01' + CAST(floor(post_timestamp / 86400) AS INTEGER)) AS first_day
  FROM instagram_posts WHERE text IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5, 6, 7
  UNION ALL
  SELECT 'tiktok' AS platform, CAST(post_id AS VARCHAR) AS post_id, text, entity, keyword,
         search_term, author.id AS author_id, min(DATE '1970-01-01' + CAST(floor(post_timestamp / 86400) AS INTEGER)) AS first_day
  FROM tiktok_posts WHERE text IS NOT NULL AND entity IS NOT NULL AND regexp_matches(text, '(?i:' || entity || ')')
  GROUP BY 1, 2, 3, 4, 5, 6, 7
),
s AS (
  SELECT platform, CAST(date_trunc('week', first_day) AS DATE) AS week,
         instr('0123456789abcdef', substr(md5('Classify: ' || text), 1, 1)) - 1 AS b
  FROM c
),
n AS (SELECT platform, week, CASE WHEN b IN (0, 2) THEN 'inference_error' WHEN b = 1 THEN 'netral' ELSE CASE WHEN b <= 7 THEN 'negatif' WHEN b <= 10 THEN 'netral' ELSE 'positif' END END AS sentiment, count(*) AS posts FROM s GROUP BY 1, 2, 3)
SELECT platform, week, sentiment, posts,
       posts / sum(posts) OVER (PARTITION BY platform, week) AS share
FROM n
