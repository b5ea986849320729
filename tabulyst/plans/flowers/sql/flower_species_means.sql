-- The size and mean measurements of each species.
SELECT label, count(*) AS flowers, avg(sepal_length) AS mean_sepal_length,
    avg(sepal_width) AS mean_sepal_width, avg(petal_length) AS mean_petal_length,
    avg(petal_width) AS mean_petal_width
FROM flowers
WHERE COLUMNS(*) IS NOT NULL
GROUP BY label
