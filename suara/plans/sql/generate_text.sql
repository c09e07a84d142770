WITH c AS (
  SELECT DISTINCT post_id, text, entity, keyword, search_term, author.id AS author_id
  FROM twitter_posts WHERE text IS NOT NULL
),
b AS (SELECT *, 'Classify: ' || text AS prompt, instr('0123456789abcdef', substr(md5('Classify: ' || text), 1, 1)) - 1 AS b FROM c)
SELECT post_id, text, entity, keyword, search_term, author_id, prompt, CASE WHEN b = 0 THEN NULL WHEN b = 1 THEN 'sentiment=netral' WHEN b = 2 THEN 'score=0.5' ELSE 'sentiment=' || CASE WHEN b <= 7 THEN 'negatif' WHEN b <= 10 THEN 'netral' ELSE 'positif' END || '; score=' || CASE b WHEN 3 THEN '-0.75' WHEN 4 THEN '-0.625' WHEN 5 THEN '-0.5' WHEN 6 THEN '-0.375' WHEN 7 THEN '-0.25' WHEN 8 THEN '-0.125' WHEN 9 THEN '0.0' WHEN 10 THEN '0.125' WHEN 11 THEN '0.25' WHEN 12 THEN '0.375' WHEN 13 THEN '0.5' WHEN 14 THEN '0.625' WHEN 15 THEN '0.75' END END AS reply FROM b
