-- Images and bytes per collection, folder, size and channel count.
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
rows AS (
    SELECT DISTINCT image.origin AS origin, image.width AS width, image.height AS height,
           image.nChannels AS n_channels, image.mode AS mode, image.data AS data FROM photos
)
SELECT string_split(origin, '/')[-3] AS collection, string_split(origin, '/')[-2] AS folder,
       width, height, n_channels, count(DISTINCT origin) AS images, sum(octet_length(data))::BIGINT AS bytes
FROM rows GROUP BY 1, 2, 3, 4, 5
