SELECT DISTINCT post_id, text, entity, keyword, search_term, author.id AS author_id
FROM twitter_posts
