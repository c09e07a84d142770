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
per_author AS (
  SELECT platform, entity, author_id, count(*) AS n FROM c
  WHERE author_id IS NOT NULL GROUP BY 1, 2, 3
),
top AS (
  SELECT platform, entity, min(author_id) AS top_author_id, max(n) AS top_n FROM (
    SELECT *, max(n) OVER (PARTITION BY platform, entity) AS m FROM per_author
  ) WHERE n = m GROUP BY 1, 2
),
totals AS (
  SELECT platform, entity, count(*) AS candidates, count(DISTINCT author_id) AS authors
  FROM c GROUP BY 1, 2
)
SELECT t.platform, t.entity, t.candidates, t.authors, p.top_author_id,
       coalesce(p.top_n, 0) / t.candidates AS top_author_share
FROM totals t LEFT JOIN top p
  ON t.platform = p.platform AND t.entity IS NOT DISTINCT FROM p.entity
