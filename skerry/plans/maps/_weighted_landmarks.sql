-- uses: ranked_landmarks
SELECT *, CASE WHEN min(distance) OVER (PARTITION BY image_id) = 0 THEN (distance = 0)::DOUBLE
               ELSE 1 / distance END AS weight
FROM ranked_landmarks
