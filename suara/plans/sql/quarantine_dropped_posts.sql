SELECT *,
       CASE WHEN text IS NULL THEN 'null_text'
            WHEN entity IS NULL THEN 'null_entity'
            ELSE 'no_mention' END AS reason
FROM tiktok_posts
WHERE text IS NULL OR entity IS NULL OR NOT regexp_matches(text, '(?i:' || entity || ')')
