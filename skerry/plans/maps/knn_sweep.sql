-- uses: weighted_landmarks
WITH placed AS (
    SELECT image_id, map_x AS x, map_y AS y,
           sqrt((x - avg(x) OVER ()) ** 2 + (y - avg(y) OVER ()) ** 2) AS from_centroid
    FROM valid_images WHERE map_x + map_y IS NOT NULL
), settings AS (
    SELECT k::INT AS k, unnest(['distance', 'uniform']) AS weights FROM range(1, 10) counts(k)
), errors AS (
    SELECT k, weights, image_id, from_centroid,
           sqrt((weighted_avg(map_x, if(weights = 'uniform', 1, weight)) - x) ** 2
                + (weighted_avg(map_y, if(weights = 'uniform', 1, weight)) - y) ** 2) AS miss
    FROM placed JOIN weighted_landmarks USING (image_id) JOIN settings ON rank <= k
    GROUP BY k, weights, image_id, from_centroid, x, y
)
SELECT k, weights, count(miss) AS images, avg(miss) AS mean_error,
       1 - avg(miss) / nullif(avg(from_centroid), 0) AS distance_r2
FROM settings LEFT JOIN errors USING (k, weights)
GROUP BY k, weights
