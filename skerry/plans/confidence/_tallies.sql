SELECT model_name, count(label) AS n, count(*) FILTER (predicted = label) AS correct,
       count(*) - count(label) AS unmatched
FROM (SELECT DISTINCT * FROM model_predictions) LEFT JOIN digit_images USING (image_id)
GROUP BY model_name
