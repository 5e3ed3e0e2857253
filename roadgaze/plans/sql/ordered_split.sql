-- First 75% of each record file's lines train, by line_id.
WITH positions AS (
    SELECT line_id, file, value,
           row_number() OVER (PARTITION BY file ORDER BY line_id) AS position,
           count(*) OVER (PARTITION BY file) AS n
    FROM record_lines
),
split AS (
    SELECT line_id, file, value, position, n,
           CASE WHEN position * 4 <= n * 3 THEN 'train' ELSE 'test' END AS split,
           regexp_extract(file, '^(.*)/[^/]*$', 1) AS rset,
           split_part(regexp_extract(file, '[^/]*$', 0), '_', 1) AS prefix
    FROM positions
)
SELECT line_id, file, split FROM split
