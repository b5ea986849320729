-- Validation accuracy for every k, by comparing all pairs.
WITH shuffled AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || flower_id), flower_id) AS place,
        count(*) OVER () AS n, (n + 3) // 4 AS tested, tested + (n - tested + 9) // 10 AS held_out
    FROM (SELECT * FROM flowers WHERE COLUMNS(*) IS NOT NULL)
),
pairs AS (
    SELECT a.flower_id, a.label, b.flower_id AS neighbor_id, b.label AS vote,
        (a.sepal_length - b.sepal_length) ** 2 + (a.sepal_width - b.sepal_width) ** 2 AS sepal,
        (a.petal_length - b.petal_length) ** 2 + (a.petal_width - b.petal_width) ** 2 AS petal
    FROM shuffled AS a, shuffled AS b
    WHERE a.place > a.tested AND a.place <= a.held_out AND b.place > b.held_out
),
neighbors AS (
    SELECT feature_set, flower_id, label, vote, row_number() OVER (
        PARTITION BY feature_set, flower_id
        ORDER BY sepal + petal * (feature_set = 'all')::INT, neighbor_id
    ) AS place
    FROM pairs, unnest(['all', 'sepal']) AS sets(feature_set)
    QUALIFY place <= 99
),
winners AS (
    SELECT feature_set, k, label, vote
    FROM neighbors JOIN (SELECT DISTINCT place::INT AS k FROM neighbors) ON place <= k
    GROUP BY feature_set, k, flower_id, label, vote
    QUALIFY row_number() OVER (
        PARTITION BY feature_set, k, flower_id ORDER BY count(*) DESC, vote
    ) = 1
),
counts AS (
    SELECT feature_set, k, count(*) AS validation_rows, count(*) FILTER (vote = label) AS correct
    FROM winners GROUP BY ALL
)
SELECT *, correct / validation_rows AS accuracy,
    correct = max(correct) OVER (PARTITION BY feature_set) AS is_best
FROM counts
