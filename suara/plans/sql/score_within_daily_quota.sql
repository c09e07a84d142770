WITH published AS ({publish_scored_posts}),
texts AS (
  SELECT text, max(coalesce(likes, 0) + coalesce(shares, 0)) AS engagement, length('Classify: ' || text) AS size
  FROM published GROUP BY text
),
taken AS (
  SELECT text, sum(size) OVER (ORDER BY engagement DESC, text) - size AS used, ceil(sum(size) OVER () / 8) AS quota FROM texts
)
SELECT published.* EXCLUDE (post_date, likes, shares, url, username), CAST(1 + floor(used / quota) AS INTEGER) AS day
FROM published JOIN taken USING (text)
