WITH p AS (SELECT *, row_number() OVER () AS rid FROM entity_periods),
ents AS (
  SELECT entity FROM facebook_posts UNION SELECT entity FROM twitter_posts
  UNION SELECT entity FROM instagram_posts UNION SELECT entity FROM tiktok_posts
),
valid AS (SELECT * FROM p WHERE NOT coalesce(date_from > date_to, false)),
flags AS (
  SELECT rid, 'inverted' AS issue FROM p WHERE date_from > date_to
  UNION ALL
  SELECT rid, 'open_ended' FROM p WHERE date_to IS NULL
  UNION ALL
  SELECT a.rid, 'duplicate' FROM p a
  WHERE EXISTS (SELECT 1 FROM p b WHERE b.rid <> a.rid AND b.entity = a.entity
                  AND b.date_from = a.date_from AND b.date_to IS NOT DISTINCT FROM a.date_to)
  UNION ALL
  SELECT a.rid, 'overlap' FROM valid a
  WHERE EXISTS (SELECT 1 FROM valid b WHERE b.rid <> a.rid AND b.entity = a.entity
                  AND a.date_from <= coalesce(b.date_to, DATE '9999-12-31')
                  AND b.date_from <= coalesce(a.date_to, DATE '9999-12-31'))
  UNION ALL
  SELECT rid, 'no_posts' FROM p
  WHERE entity NOT IN (SELECT entity FROM ents WHERE entity IS NOT NULL)
)
SELECT p.entity, p.date_from, p.date_to, p.period_name, f.issue
FROM flags f JOIN p USING (rid)
