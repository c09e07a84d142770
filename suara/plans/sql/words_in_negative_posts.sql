WITH posts AS (
  SELECT DISTINCT entity, platform, post_id, text, sentiment = 'negatif' AS negative
  FROM ({score_all_platforms}) WHERE sentiment <> 'inference_error'
),
totals AS (
  SELECT entity, count(*) FILTER (negative) AS all_negatives, count(*) FILTER (NOT negative) AS all_others FROM posts GROUP BY ALL
),
words AS (
  SELECT entity, negative, unnest(list_distinct(regexp_extract_all(
    regexp_replace(regexp_replace(lower(text), 'https?://\S*', ' ', 'g'), '@\S*', ' ', 'g'), '[\p{L}\p{Nd}]+'))) AS word
  FROM posts
),
counts AS (
  SELECT entity, word, count(*) FILTER (negative) AS negatives, count(*) FILTER (NOT negative) AS others FROM words GROUP BY ALL
)
SELECT c.entity, word, negatives, others,
       CASE WHEN others > 0 THEN (negatives / all_negatives) / (others / all_others) END AS lift
FROM counts c JOIN totals t ON c.entity IS NOT DISTINCT FROM t.entity WHERE negatives >= 5
