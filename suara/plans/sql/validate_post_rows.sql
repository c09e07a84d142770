WITH known AS (SELECT DISTINCT entity FROM entity_periods WHERE entity IS NOT NULL),
raw AS (
  SELECT 'facebook' AS platform, CAST(post_id AS VARCHAR) AS post_id, text, entity, keyword,
         search_term, author, post_timestamp, lang, like_count, share_count, url, scraped_at
  FROM facebook_posts
  UNION ALL
  SELECT 'twitter', CAST(post_id AS VARCHAR), text, entity, keyword, search_term, author,
         post_timestamp, lang, like_count, share_count, url, scraped_at FROM twitter_posts
  UNION ALL
  SELECT 'instagram', CAST(post_id AS VARCHAR), text, entity, keyword, search_term, author,
         post_timestamp, lang, like_count, share_count, url, scraped_at FROM instagram_posts
  UNION ALL
  SELECT 'tiktok', CAST(post_id AS VARCHAR), text, entity, keyword, search_term, author,
         post_timestamp, lang, like_count, share_count, url, scraped_at FROM tiktok_posts
),
counts AS (
  SELECT platform,
         count(*) FILTER (WHERE text IS NULL) AS null_text,
         count(*) FILTER (WHERE text IS NOT NULL AND regexp_matches(text, '^\s*$')) AS blank_text,
         count(*) FILTER (WHERE entity IS NULL) AS null_entity,
         count(*) FILTER (WHERE entity IS NOT NULL
                            AND entity NOT IN (SELECT entity FROM known)) AS entity_without_period,
         count(*) FILTER (WHERE post_timestamp IS NULL) AS null_timestamp,
         count(*) FILTER (WHERE author.id IS NULL) AS null_author_id,
         count(*) AS total
  FROM raw GROUP BY platform
),
uniq AS (SELECT platform, count(*) AS groups FROM (SELECT DISTINCT * FROM raw) GROUP BY platform)
SELECT platform, 'null_text' AS issue, null_text AS rows FROM counts
UNION ALL SELECT platform, 'blank_text', blank_text FROM counts
UNION ALL SELECT platform, 'null_entity', null_entity FROM counts
UNION ALL SELECT platform, 'entity_without_period', entity_without_period FROM counts
UNION ALL SELECT platform, 'null_timestamp', null_timestamp FROM counts
UNION ALL SELECT platform, 'null_author_id', null_author_id FROM counts
UNION ALL SELECT c.platform, 'repeated_row', c.total - u.groups FROM counts c JOIN uniq u USING (platform)
