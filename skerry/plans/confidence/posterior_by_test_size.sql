SELECT model_name, n, n = total AS is_all, correct::BIGINT AS correct,
       (correct + 1) / (n + 2) AS mean, sqrt(mean * (1 - mean) / (n + 3)) AS std
FROM (
    SELECT model_name, row_number() OVER w AS n, count(*) OVER (PARTITION BY model_name) AS total,
           sum(coalesce(predicted = label, false)::INT) OVER w AS correct
    FROM (SELECT DISTINCT * FROM model_predictions) JOIN digit_images USING (image_id)
    WHERE label IS NOT NULL
    WINDOW w AS (PARTITION BY model_name ORDER BY scored_at, prediction_id)
)
WHERE n = total OR regexp_full_match(n::VARCHAR, '100+')
