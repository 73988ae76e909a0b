-- uses: weighted_landmarks
SELECT image_id, label, weighted_avg(w.map_x, weight) AS x, weighted_avg(w.map_y, weight) AS y,
       avg(w.map_x) AS uniform_x, avg(w.map_y) AS uniform_y
FROM weighted_landmarks w JOIN valid_images USING (image_id)
WHERE rank <= 5
GROUP BY image_id, label
