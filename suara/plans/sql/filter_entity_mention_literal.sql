SELECT * FROM tiktok_posts
WHERE text IS NOT NULL AND entity IS NOT NULL
  AND contains(lower(text), lower(entity))
