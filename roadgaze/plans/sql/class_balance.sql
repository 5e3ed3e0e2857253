-- Usable records per label and split, and their share of the split.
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
counts AS (
    SELECT u.label::INTEGER AS label, s.split, count(*) AS records
    FROM usable u JOIN split s USING (line_id) GROUP BY 1, 2
)
SELECT label, split, records, records / sum(records) OVER (PARTITION BY split) AS share FROM counts
