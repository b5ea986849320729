-- The kinds of value that each top-level JSON field takes.
WITH objects AS MATERIALIZED (
    SELECT line_id, line FROM device_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
),
entries AS (
    SELECT line_id, entry.key AS field, entry.value ->> '$' AS text,
        CASE
            WHEN entry.type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
                THEN 'long'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
            WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type = 'OBJECT' THEN 'struct'
            WHEN entry.type <> 'NULL' THEN lower(entry.type)
        END AS kind
    FROM objects, json_each(line) AS entry
)
SELECT field,
    CASE WHEN count(DISTINCT kind) = 1 THEN max(kind)
        WHEN bool_and(kind IN ('long', 'double')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(*) AS present, count(kind) AS non_null, count(DISTINCT kind)::INT AS kinds
FROM entries
GROUP BY field
