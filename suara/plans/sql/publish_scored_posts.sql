WITH scored AS ({score_all_platforms}),
seen AS (
  SELECT 'facebook' AS platform, CAST(post_id AS VARCHAR) AS post_id, * EXCLUDE (post_id) FROM facebook_posts
  UNION ALL BY NAME
  SELECT 'twitter' AS platform, CAST(post_id AS VARCHAR) AS post_id, * EXCLUDE (post_id) FROM twitter_posts
  UNION ALL BY NAME
  SELECT 'instagram' AS platform, CAST(post_id AS VARCHAR) AS post_id, * EXCLUDE (post_id) FROM instagram_posts
  UNION ALL BY NAME
  SELECT 'tiktok' AS platform, CAST(post_id AS VARCHAR) AS post_id, * EXCLUDE (post_id) FROM tiktok_posts
),
dates AS (
  SELECT platform, post_id, min(DATE '1970-01-01' + CAST(floor(post_timestamp / 86400) AS INTEGER)) AS post_date,
         max(scraped_at) AS latest
  FROM seen GROUP BY ALL
),
facts AS (
  SELECT platform, post_id, any_value(post_date) AS post_date, max(like_count) AS likes, max(share_count) AS shares,
         min(url) AS url, min(author.username) AS username
  FROM seen JOIN dates USING (platform, post_id) WHERE scraped_at = latest GROUP BY platform, post_id
)
SELECT scored.*, post_date, likes, shares, url, username FROM scored LEFT JOIN facts USING (platform, post_id)
