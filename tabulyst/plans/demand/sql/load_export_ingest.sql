-- One reading per good export line and client column.
WITH split AS (
    SELECT file_name, line_id,
        list_transform(string_split(line, ';'), lambda field: trim(field, ' "')) AS fields
    FROM load_export_lines
),
headers AS (
    SELECT file_name, min(line_id) AS header_id, arg_min(fields, line_id) AS header
    FROM split GROUP BY file_name
),
good AS (
    SELECT *, try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') AS ts
    FROM split JOIN headers USING (file_name)
    WHERE line_id > header_id AND len(fields) = len(header)
        AND strftime(ts, '%Y-%m-%d %H:%M:%S') = fields[1]
),
cells AS (
    SELECT file_name, line_id, ts, unnest(range(1, len(header))) AS position,
        unnest(header[2:]) AS client, unnest(fields[2:]) AS field
    FROM good
),
readings AS (
    SELECT *, CASE WHEN regexp_full_match(field, '-?[0-9]+([,.][0-9]+)?')
        THEN replace(field, ',', '.')::DOUBLE END AS kw
    FROM cells
)
SELECT file_name, client, ts, kw FROM readings
