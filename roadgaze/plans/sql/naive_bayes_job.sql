-- Naive Bayes predictions and labels for every kept test line.
WITH lines AS (
    SELECT line_id, file, value,
           CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
    FROM record_lines
),
fields AS (
    SELECT *, string_split(line, ',') AS f FROM lines
),
tokens AS (
    SELECT *, len(f) AS n_fields, TRY_CAST(f[1] AS DOUBLE) AS num_label, f[2] AS raw_name,
           string_split(rtrim(f[3], ' '), ' ') AS toks
    FROM fields
),
kept AS (
    SELECT *, list_filter(toks, lambda t: t <> '') AS kept_toks FROM tokens
),
nums AS (
    SELECT *, list_transform(kept_toks, lambda t: TRY_CAST(t AS DOUBLE)) AS vals FROM kept
),
parsed AS (
    SELECT line_id, file, value, line, n_fields, num_label, raw_name,
           vals || list_transform(range(len(toks) - len(kept_toks)), lambda i: 0.0::DOUBLE) AS feats,
           coalesce(len(kept_toks) > 0 AND list_count(vals) = len(vals), false) AS numbers_ok,
           coalesce(n_fields >= 3 AND num_label IS NOT NULL AND len(kept_toks) > 0
                    AND list_count(vals) = len(vals), false) AS valid
    FROM nums
),
usable AS (
    SELECT line_id, file, num_label AS label, raw_name AS name, feats AS features
    FROM parsed
    WHERE valid AND num_label >= 0 AND num_label <= 9 AND num_label = floor(num_label)
),
positions AS (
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
),
nb_rows AS (
    SELECT u.line_id, u.file, u.label, u.name, u.features, s.split
    FROM usable u JOIN split s USING (line_id)
    WHERE len(u.features) = 768 AND coalesce(list_min(u.features) >= 0, true)
),
train_values AS (
    SELECT label, generate_subscripts(features, 1) - 1 AS j, unnest(features) AS x
    FROM nb_rows WHERE split = 'train'
),
class_n AS (
    SELECT label, count(*) AS n_c FROM nb_rows WHERE split = 'train' GROUP BY label
),
sums AS (
    SELECT label, j, sum(x) AS s FROM train_values GROUP BY label, j
),
totals AS (
    SELECT label, sum(s) AS total FROM sums GROUP BY label
),
params AS (
    SELECT c.label, s.j AS feature,
           ln((c.n_c + 1) / ((SELECT sum(n_c) FROM class_n) + (SELECT count(*) FROM class_n))) AS log_prior,
           ln((s.s + 1) / (t.total + 768)) AS log_theta
    FROM class_n c JOIN sums s USING (label) JOIN totals t USING (label)
),
test_values AS (
    SELECT line_id, generate_subscripts(features, 1) - 1 AS j, unnest(features) AS x
    FROM nb_rows WHERE split = 'test'
),
scores AS (
    SELECT v.line_id, p.label AS c, max(p.log_prior) + sum(v.x * p.log_theta) AS score
    FROM test_values v JOIN params p ON p.feature = v.j
    GROUP BY v.line_id, p.label
),
predicted AS (
    SELECT line_id, c AS prediction
    FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY score DESC, c ASC) AS r FROM scores)
    WHERE r = 1
)
SELECT r.line_id, p.prediction, r.label
FROM nb_rows r JOIN predicted p USING (line_id) WHERE r.split = 'test'
