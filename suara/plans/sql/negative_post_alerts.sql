WITH days AS (
  SELECT entity, post_date, count(DISTINCT (platform, post_id)) AS negatives
  FROM ({publish_scored_posts}) WHERE sentiment = 'negatif' AND post_date IS NOT NULL GROUP BY ALL
),
means AS (
  SELECT a.entity, a.post_date, a.negatives, coalesce(sum(b.negatives), 0) / 28 AS baseline
  FROM days a LEFT JOIN days b
    ON a.entity IS NOT DISTINCT FROM b.entity AND b.post_date BETWEEN a.post_date - 28 AND a.post_date - 1
  GROUP BY ALL
)
SELECT *, negatives >= 3 AND negatives > 3 * baseline AS alert FROM means
