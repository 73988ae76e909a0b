-- uses: valid_images
-- Squared distances as |a|² + |b|² - 2 a·b, where only pixels that both have inked add to a·b.
WITH image_ink AS (
    SELECT * FROM (SELECT image_id, unnest(range(784)) AS pixel, unnest(pixels) AS ink FROM valid_images)
    WHERE ink <> 0 OR pixel = 0
), landmark_ink AS (
    SELECT * FROM (SELECT landmark_id, unnest(range(784)) AS pixel, unnest(pixels) AS ink FROM map_landmarks)
    WHERE ink <> 0 OR pixel = 0
)
SELECT image_id, landmark_id, map_x, map_y, sqrt(a + b - 2 * ab) AS distance,
       row_number() OVER (PARTITION BY image_id ORDER BY distance, landmark_id)::INT AS rank
FROM (SELECT image_id, landmark_id, sum(i.ink * l.ink) AS ab
      FROM image_ink i JOIN landmark_ink l USING (pixel) GROUP BY ALL)
JOIN (SELECT image_id, sum(ink * ink) AS a FROM image_ink GROUP BY ALL) USING (image_id)
JOIN (SELECT landmark_id, sum(ink * ink) AS b FROM landmark_ink GROUP BY ALL) USING (landmark_id)
JOIN map_landmarks USING (landmark_id)
QUALIFY rank <= 9
