-- The confusion of the ten nearest train images, by comparing all pairs.
WITH images AS (
    SELECT image_id, label, pixels::DOUBLE[] AS pixels FROM digit_images
    WHERE len(pixels) = 784 AND list_count(pixels) = 784 AND label BETWEEN 0 AND 9
),
sides AS (
    SELECT *, row_number() OVER (ORDER BY image_id) <= 6 * count(*) OVER () // 7 AS trains
    FROM images
),
neighbors AS (
    SELECT test.image_id, test.label AS true_label, train.label AS predicted_label
    FROM sides AS test JOIN sides AS train ON train.trains AND NOT test.trains
    QUALIFY row_number() OVER (
        PARTITION BY test.image_id ORDER BY list_distance(test.pixels, train.pixels), train.image_id
    ) <= 10
),
outcomes AS (
    SELECT * FROM neighbors
    GROUP BY image_id, true_label, predicted_label
    QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY count(*) DESC, predicted_label) = 1
),
grid AS (
    SELECT (range // 10)::INT AS true_label, (range % 10)::INT AS predicted_label FROM range(100)
)
SELECT true_label, predicted_label, count(image_id) AS images,
    count(image_id) / nullif(sum(count(image_id)) OVER (PARTITION BY true_label), 0) AS share
FROM grid LEFT JOIN outcomes USING (true_label, predicted_label)
GROUP BY true_label, predicted_label
