SELECT * FROM twitter_posts WHERE text IS NOT NULL
