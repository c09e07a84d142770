WITH c AS (
  SELECT DISTINCT 'facebook' AS platform, CAST(post_id AS VARCHAR) AS post_id, text, entity,
         keyword, search_term, author.id AS author_id
  FROM facebook_posts WHERE text IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'twitter', CAST(post_id AS VARCHAR), text, entity, keyword, search_term,
         author.id FROM twitter_posts WHERE text IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'instagram', CAST(post_id AS VARCHAR), text, entity, keyword, search_term,
         author.id FROM instagram_posts WHERE text IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'tiktok', CAST(post_id AS VARCHAR), text, entity, keyword, search_term,
         author.id FROM tiktok_posts
  WHERE text IS NOT NULL AND entity IS NOT NULL AND regexp_matches(text, '(?i:' || entity || ')')
)
SELECT platform, count(*) AS candidates, count(DISTINCT text) AS distinct_texts,
       2 * count(*) AS requests, CAST(sum(length('Classify: ' || text)) AS BIGINT) AS prompt_chars
FROM c GROUP BY platform
