-- Decodable images per collection and label, and their share.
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
counts AS (SELECT collection, label, count(*) AS images FROM labeled WHERE width > 0 GROUP BY 1, 2)
SELECT collection, label, images, images / sum(images) OVER (PARTITION BY collection) AS share FROM counts
