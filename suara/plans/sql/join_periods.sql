SELECT p.post_id, p.text, p.entity, p.keyword, p.search_term, p.author.id AS author_id,
       p.post_timestamp, r.date_from, r.date_to, r.period_name
FROM twitter_posts p
LEFT JOIN entity_periods r
  ON p.entity = r.entity
 AND DATE '1970-01-01' + CAST(floor(p.post_timestamp / 86400) AS INTEGER)
     BETWEEN r.date_from AND r.date_to
