-- Per label and position: records, mean and sample standard deviation (width 768), from exact sums.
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
vals AS (
    SELECT label::INTEGER AS label, generate_subscripts(features, 1) - 1 AS position, unnest(features) AS x
    FROM usable WHERE len(features) = 768
)
, sums AS (
    SELECT label, position, count(*) AS records, sum(x) AS s, sum(x * x) AS ss FROM vals GROUP BY label, position
)
SELECT label, position::INTEGER AS position, records, s / records AS mean,
       CASE WHEN records > 1
            THEN sqrt(greatest((records::DOUBLE * ss - s * s) / (records::DOUBLE * (records - 1)), 0.0)) END AS stddev
FROM sums
