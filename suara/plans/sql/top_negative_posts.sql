WITH posts AS (
  SELECT DISTINCT entity, platform, post_id, text, coalesce(likes, 0) + coalesce(shares, 0) AS engagement, post_date, url
  FROM ({publish_scored_posts}) WHERE sentiment = 'negatif'
)
SELECT *, row_number() OVER (PARTITION BY entity ORDER BY engagement DESC, platform, post_id, text) AS rank
FROM posts QUALIFY rank <= 10
