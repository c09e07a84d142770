WITH c AS (
  SELECT DISTINCT post_id, text, entity, keyword, search_term, author.id AS author_id
  FROM twitter_posts WHERE text IS NOT NULL
),
b AS (SELECT *, 'Classify: ' || text AS prompt, instr('0123456789abcdef', substr(md5('Classify: ' || text), 1, 1)) - 1 AS b FROM c)
SELECT post_id, text, entity, keyword, search_term, author_id, 'inference_error' AS sentiment, CAST(0.5 AS DOUBLE) AS score,
       'error_with_score' AS reason
FROM b WHERE b = 2
