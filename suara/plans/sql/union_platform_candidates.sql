WITH periods AS (SELECT * FROM entity_periods),
rows AS (
  SELECT 'facebook' AS platform, CAST(post_id AS VARCHAR) AS post_id, text, entity, keyword,
         search_term, author.id AS author_id, post_timestamp FROM facebook_posts
  UNION ALL
  SELECT 'twitter', CAST(post_id AS VARCHAR), text, entity, keyword, search_term, author.id,
         post_timestamp FROM twitter_posts
  UNION ALL
  SELECT 'instagram', CAST(post_id AS VARCHAR), text, entity, keyword, search_term, author.id,
         post_timestamp FROM instagram_posts
  UNION ALL
  SELECT 'tiktok', CAST(post_id AS VARCHAR), text, entity, keyword, search_term, author.id,
         post_timestamp FROM tiktok_posts
  WHERE entity IS NOT NULL AND text IS NOT NULL AND regexp_matches(text, '(?i:' || entity || ')')
)
SELECT DISTINCT p.platform, p.post_id, p.text, p.entity, p.keyword, p.search_term, p.author_id
FROM rows p
LEFT JOIN periods r
  ON p.entity = r.entity
 AND DATE '1970-01-01' + CAST(floor(p.post_timestamp / 86400) AS INTEGER)
     BETWEEN r.date_from AND r.date_to
WHERE p.text IS NOT NULL
