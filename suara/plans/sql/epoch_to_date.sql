SELECT post_id, post_timestamp,
       DATE '1970-01-01' + CAST(floor(post_timestamp / 86400) AS INTEGER) AS post_date
FROM twitter_posts
