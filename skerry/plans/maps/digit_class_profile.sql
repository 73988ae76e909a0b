-- uses: valid_images
WITH means AS (
    SELECT label, list(mean ORDER BY pixel) AS mean_pixels
    FROM (SELECT label, pixel, avg(value) AS mean
          FROM (SELECT label, unnest(range(784)) AS pixel, unnest(pixels) AS value FROM valid_images) GROUP BY ALL)
    GROUP BY label
), checked AS (
    SELECT label, coalesce(len(pixels) = 784 AND list_count(pixels) = 784, false) AS ok,
           if(ok AND map_y IS NOT NULL, map_x, NULL) AS x, if(ok AND map_x IS NOT NULL, map_y, NULL) AS y
    FROM digit_images
)
SELECT c.label, count(*) AS images, count(*) FILTER (ok) AS valid, mean_pixels, count(x) AS placed,
       avg(x) AS centre_x, avg(y) AS centre_y, stddev_pop(x) AS std_x, stddev_pop(y) AS std_y
FROM checked c LEFT JOIN means m ON c.label IS NOT DISTINCT FROM m.label
GROUP BY c.label, mean_pixels
