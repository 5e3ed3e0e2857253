-- Parsable and correct pairs per prediction file.
WITH pred AS (
    SELECT line_id, file,
           len(string_split(translate(value, '() ', ''), ',')) AS n_fields,
           TRY_CAST(string_split(translate(value, '() ', ''), ',')[1] AS DOUBLE) AS p,
           TRY_CAST(string_split(translate(value, '() ', ''), ',')[2] AS DOUBLE) AS l
    FROM prediction_lines
),
scan AS (
    SELECT line_id, file,
           CASE WHEN n_fields >= 2 AND p IS NOT NULL AND l IS NOT NULL THEN p END AS prediction,
           CASE WHEN n_fields >= 2 AND p IS NOT NULL AND l IS NOT NULL THEN l END AS label,
           coalesce(n_fields >= 2 AND p IS NOT NULL AND l IS NOT NULL, false) AS ok,
           regexp_extract(file, '^(.*)/[^/]*$', 1) AS run
    FROM pred
),
pairs AS (
    SELECT *, coalesce(ok AND NOT isnan(prediction) AND NOT isnan(label) AND prediction = label, false) AS hit
    FROM scan
)
SELECT file, count(*) FILTER (WHERE ok) AS total, count(*) FILTER (WHERE hit) AS correct,
       CASE WHEN count(*) FILTER (WHERE ok) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE hit))::DOUBLE / count(*) FILTER (WHERE ok) END AS accuracy
FROM pairs GROUP BY file
