-- Per run and class: hits, predictions, occurrences, precision, recall, F1.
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
),
conf AS (
    SELECT run, label, prediction, count(*) AS pairs
    FROM pairs WHERE ok AND NOT isnan(label) AND NOT isnan(prediction)
    GROUP BY run, label, prediction
),
per_class AS (
    SELECT run, class, sum(tp) AS tp, sum(predicted) AS predicted, sum(actual) AS actual FROM (
        SELECT run, label AS class, CASE WHEN label = prediction THEN pairs ELSE 0 END AS tp,
               0 AS predicted, pairs AS actual FROM conf
        UNION ALL
        SELECT run, prediction AS class, 0, pairs, 0 FROM conf
    ) GROUP BY run, class
),
pr AS (
    SELECT run, class, tp::BIGINT AS tp, predicted::BIGINT AS predicted, actual::BIGINT AS actual,
           CASE WHEN predicted = 0 THEN NULL ELSE tp::DOUBLE / predicted END AS precision,
           CASE WHEN actual = 0 THEN NULL ELSE tp::DOUBLE / actual END AS recall
    FROM per_class
)
SELECT run, class, tp, predicted, actual, precision, recall,
       CASE WHEN precision + recall = 0 THEN NULL ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
