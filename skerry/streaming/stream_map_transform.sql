-- uses: weighted_landmarks
SELECT image_id, weighted_avg(map_x, weight) AS x, weighted_avg(map_y, weight) AS y,
       min(distance) AS nearest_distance
FROM weighted_landmarks
WHERE rank <= 5
GROUP BY image_id
