WITH posts AS (
  SELECT DISTINCT entity, platform, post_id, text, post_date, sentiment = 'negatif' AS negative
  FROM ({publish_scored_posts}) WHERE post_date IS NOT NULL AND sentiment <> 'inference_error'
),
periods AS (SELECT DISTINCT * FROM entity_periods WHERE date_to >= date_from)
SELECT p.entity, date_from, date_to, period_name,
       count(post_date) FILTER (post_date < date_from) AS posts_before,
       avg(CAST(negative AS INTEGER)) FILTER (post_date < date_from) AS share_before,
       count(post_date) FILTER (post_date >= date_from) AS posts_during,
       avg(CAST(negative AS INTEGER)) FILTER (post_date >= date_from) AS share_during
FROM periods p LEFT JOIN posts
  ON p.entity = posts.entity AND post_date BETWEEN date_from - CAST(date_to - date_from + 1 AS INTEGER) AND date_to
GROUP BY ALL
