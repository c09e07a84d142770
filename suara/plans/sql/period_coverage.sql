SELECT r.entity, r.date_from, r.date_to, r.period_name,
       count(p.post_id) AS post_rows, count(DISTINCT p.post_id) AS distinct_posts
FROM (SELECT *, row_number() OVER () AS rid FROM entity_periods) r
LEFT JOIN twitter_posts p
  ON p.text IS NOT NULL AND p.entity = r.entity
 AND DATE '1970-01-01' + CAST(floor(p.post_timestamp / 86400) AS INTEGER)
     BETWEEN r.date_from AND r.date_to
GROUP BY r.rid, r.entity, r.date_from, r.date_to, r.period_name
