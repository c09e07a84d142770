WITH t AS (
  SELECT entity, text,
         text IS NOT NULL AND regexp_matches(text, '(?i:' || entity || ')') AS rx,
         text IS NOT NULL AND contains(lower(text), lower(entity)) AS lit
  FROM tiktok_posts WHERE entity IS NOT NULL
)
SELECT entity,
       count(*) FILTER (WHERE text IS NOT NULL) AS rows,
       count(*) FILTER (WHERE rx AND NOT lit) AS regex_only,
       count(*) FILTER (WHERE lit AND NOT rx) AS literal_only
FROM t GROUP BY entity
