SELECT post_id, text, entity, keyword, search_term, author_id, 'Classify toward "' || coalesce(entity, 'None') || '": ' || text AS prompt
FROM (SELECT DISTINCT post_id, text, entity, keyword, search_term, author.id AS author_id
  FROM twitter_posts WHERE text IS NOT NULL)
