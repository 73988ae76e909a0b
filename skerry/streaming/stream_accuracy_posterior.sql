SELECT model_name, count(*) AS n, count(*) FILTER (predicted = label) AS correct,
       max(scored_at) AS last_scored_at, (correct + 1) / (n + 2) AS mean,
       sqrt(mean * (1 - mean) / (n + 3)) AS std
FROM (SELECT DISTINCT * FROM model_predictions) JOIN digit_images USING (image_id)
WHERE label IS NOT NULL
GROUP BY model_name
