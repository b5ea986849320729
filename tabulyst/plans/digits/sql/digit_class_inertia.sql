-- Summed squared distances of each digit to the mean images.
WITH images AS (
    SELECT image_id, label, pixels::DOUBLE[] AS pixels FROM digit_images
    WHERE len(pixels) = 784 AND list_count(pixels) = 784 AND label BETWEEN 0 AND 9
),
means AS (
    SELECT label, position, avg(pixel) AS mean
    FROM (SELECT label, unnest(range(784)) AS position, unnest(pixels) AS pixel FROM images)
    GROUP BY ALL
),
centers AS (SELECT label, list(mean ORDER BY position) AS center FROM means GROUP BY label),
distances AS (
    SELECT images.label, list_sort(list(list_distance(pixels, center) ** 2)) AS ascending,
        max(list_distance(pixels, center) ** 2) FILTER (images.label = centers.label) AS own
    FROM images, centers
    GROUP BY image_id, images.label
)
SELECT label, count(*) AS images, any_value(center) AS center, sum(own) AS own_inertia,
    sum(ascending[1]) AS nearest_inertia,
    sum(coalesce(ascending[2], ascending[1])) AS second_inertia
FROM distances JOIN centers USING (label)
GROUP BY label
