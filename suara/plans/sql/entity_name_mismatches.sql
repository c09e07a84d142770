WITH raw AS (
  SELECT 'facebook' AS platform, entity FROM facebook_posts
  UNION ALL SELECT 'twitter', entity FROM twitter_posts
  UNION ALL SELECT 'instagram', entity FROM instagram_posts
  UNION ALL SELECT 'tiktok', entity FROM tiktok_posts
),
known AS (SELECT DISTINCT entity FROM entity_periods WHERE entity IS NOT NULL),
counts AS (
  SELECT platform, entity, count(*) AS rows FROM raw
  WHERE entity IS NOT NULL AND entity NOT IN (SELECT entity FROM known)
  GROUP BY platform, entity
)
SELECT c.platform, c.entity, c.rows,
       (SELECT min(k.entity) FROM known k
        WHERE lower(regexp_replace(k.entity, '^\s+|\s+$', '', 'g'))
            = lower(regexp_replace(c.entity, '^\s+|\s+$', '', 'g'))) AS near_match
FROM counts c
