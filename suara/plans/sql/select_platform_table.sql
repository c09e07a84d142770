SELECT * FROM twitter_posts
