SELECT post_id, text, entity, keyword, search_term, author.id AS author_id
FROM twitter_posts WHERE text IS NOT NULL
EXCEPT
SELECT p.post_id, p.text, p.entity, p.keyword, p.search_term, p.author.id
FROM twitter_posts p
JOIN entity_periods r
  ON p.entity = r.entity
 AND DATE '1970-01-01' + CAST(floor(p.post_timestamp / 86400) AS INTEGER)
     BETWEEN r.date_from AND r.date_to
WHERE p.text IS NOT NULL
