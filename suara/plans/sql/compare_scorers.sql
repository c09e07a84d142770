WITH scored AS (
  SELECT *, instr('0123456789abcdef', substr(md5('Classify toward "' || coalesce(entity, 'None') || '": ' || text), 1, 1)) - 1 AS d
  FROM ({score_all_platforms})
),
both_ways AS (
  SELECT platform, entity, sentiment AS general_sentiment, score,
         CASE WHEN d = 2 THEN 'inference_error' WHEN d IN (0, 1, 8, 9, 10) THEN 'netral' WHEN d <= 7 THEN 'negatif' ELSE 'positif' END AS entity_sentiment,
         CASE WHEN d = 0 THEN 0 WHEN d = 1 THEN NULL WHEN d = 2 THEN 0.5 ELSE (d - 9) / 8 END AS entity_score
  FROM scored
)
SELECT platform, entity, general_sentiment, entity_sentiment, count(*) AS posts, avg(entity_score - score) AS mean_shift
FROM both_ways GROUP BY ALL
