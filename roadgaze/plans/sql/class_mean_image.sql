-- Mean gray image per label after resizing every image to 32x24.
WITH img AS (
    SELECT DISTINCT ON (image.origin) image.origin AS origin, image.height AS height, image.width AS width,
           image.nChannels AS n_channels, image.mode AS mode, image.data AS data
    FROM photos
),
labeled AS (
    SELECT *,
           string_split(origin, '/')[-3] AS collection,
           string_split(origin, '/')[-2] AS folder,
           CASE WHEN regexp_matches(substr(string_split(origin, '/')[-2], 2), '^[0-9]+$')
                 AND TRY_CAST(substr(string_split(origin, '/')[-2], 2) AS INTEGER) BETWEEN 0 AND 9
                THEN TRY_CAST(substr(string_split(origin, '/')[-2], 2) AS INTEGER) END AS label,
           url_decode(string_split(origin, '/')[-1]) AS name
    FROM img
),
bytes AS (
    SELECT origin, label, name, width, height, n_channels,
           list_transform(regexp_extract_all(hex(data), '..'), lambda h: ('0x' || h)::INTEGER) AS b
    FROM labeled WHERE width > 0 AND label IS NOT NULL
),
vec AS (
    SELECT origin, label, name, width, height,
           CASE WHEN n_channels = 1 THEN b
                ELSE list_transform(range(width * height), lambda i:
                         (b[i * n_channels + 3] * 21) // 100
                       + (b[i * n_channels + 2] * 72) // 100
                       + (b[i * n_channels + 1] * 7) // 100) END AS pixels
    FROM bytes
),
resized AS (
    SELECT origin, label,
           list_transform(range(32 * 24), lambda k:
               pixels[((2 * (k // 32) + 1) * height) // 48 * width + ((2 * (k % 32) + 1) * width) // 64 + 1]) AS pixels
    FROM vec
),
vals AS (
    SELECT label, generate_subscripts(pixels, 1) AS pos, unnest(pixels)::DOUBLE AS x FROM resized
),
sums AS (
    SELECT label, pos, sum(x) AS s FROM vals GROUP BY label, pos
),
counts AS (
    SELECT label, count(*) AS images FROM resized GROUP BY label
)
SELECT c.label, c.images, list(s.s / c.images ORDER BY s.pos) AS mean
FROM counts c JOIN sums s USING (label) GROUP BY c.label, c.images
