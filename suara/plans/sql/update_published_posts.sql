WITH published AS ({publish_scored_posts}),
seen AS (
  SELECT 'facebook' AS platform, CAST(post_id AS VARCHAR) AS post_id, * EXCLUDE (post_id) FROM facebook_posts
  UNION ALL BY NAME
  SELECT 'twitter' AS platform, CAST(post_id AS VARCHAR) AS post_id, * EXCLUDE (post_id) FROM twitter_posts
  UNION ALL BY NAME
  SELECT 'instagram' AS platform, CAST(post_id AS VARCHAR) AS post_id, * EXCLUDE (post_id) FROM instagram_posts
  UNION ALL BY NAME
  SELECT 'tiktok' AS platform, CAST(post_id AS VARCHAR) AS post_id, * EXCLUDE (post_id) FROM tiktok_posts
),
first AS (
  SELECT platform, post_id, text, entity, keyword, search_term, author.id AS author_id,
         min(CASE WHEN scraped_at < '2024-03-01' THEN 1 WHEN scraped_at < '2024-05-01' THEN 2 ELSE 3 END) AS first_run
  FROM seen GROUP BY ALL
)
SELECT p.*, CAST(first_run AS INTEGER) AS first_run
FROM published p JOIN first f
  ON p.platform = f.platform AND p.post_id = f.post_id AND p.text = f.text AND p.search_term = f.search_term
 AND p.entity IS NOT DISTINCT FROM f.entity AND p.keyword IS NOT DISTINCT FROM f.keyword
 AND p.author_id IS NOT DISTINCT FROM f.author_id
