-- Naive Bayes hold-out accuracy on quantised embeddings, split per label by vec_id.
WITH px AS (
    SELECT vec_id, label,
           CASE WHEN len(embedding) = 64 THEN 8 END AS width,
           CASE WHEN len(embedding) = 64 THEN 8 END AS height,
           list_transform(embedding, lambda x: least(255, greatest(0, floor((x::DOUBLE + 1) * 128)))::INTEGER) AS pixels
    FROM embeddings
    WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding)
),
ranked AS (
    SELECT vec_id, label::DOUBLE AS label, list_transform(pixels, lambda p: p::DOUBLE) AS features,
           row_number() OVER (PARTITION BY label ORDER BY vec_id) AS pos, count(*) OVER (PARTITION BY label) AS n
    FROM px WHERE label IS NOT NULL
),
rows AS (SELECT *, CASE WHEN pos * 4 <= n * 3 THEN 'train' ELSE 'test' END AS split FROM ranked),
train_values AS (SELECT label, generate_subscripts(features, 1) - 1 AS j, unnest(features) AS x FROM rows WHERE split = 'train'),
class_n AS (SELECT label, count(*) AS n_c FROM rows WHERE split = 'train' GROUP BY label),
width AS (SELECT max(len(features)) AS d FROM rows),
sums AS (SELECT label, j, sum(x) AS s FROM train_values GROUP BY label, j),
totals AS (SELECT label, sum(s) AS total FROM sums GROUP BY label),
params AS (
    SELECT c.label, s.j AS feature,
           ln((c.n_c + 1) / ((SELECT sum(n_c) FROM class_n) + (SELECT count(*) FROM class_n))) AS log_prior,
           ln((s.s + 1) / (t.total + (SELECT d FROM width))) AS log_theta
    FROM class_n c JOIN sums s USING (label) JOIN totals t USING (label)
),
test_values AS (SELECT vec_id, label, generate_subscripts(features, 1) - 1 AS j, unnest(features) AS x FROM rows WHERE split = 'test'),
scores AS (
    SELECT v.vec_id, p.label AS c, max(p.log_prior) + sum(v.x * p.log_theta) AS score
    FROM test_values v JOIN params p ON p.feature = v.j GROUP BY v.vec_id, p.label
),
predicted AS (
    SELECT vec_id, c AS prediction FROM (
        SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, c ASC) AS r FROM scores) WHERE r = 1
),
test AS (SELECT r.vec_id, r.label, p.prediction FROM rows r LEFT JOIN predicted p USING (vec_id) WHERE r.split = 'test')
SELECT (SELECT count(*) FROM rows WHERE split = 'train') AS train_rows,
       (SELECT count(*) FROM test) AS test_rows,
       (SELECT count(*) FROM test WHERE prediction = label) AS correct,
       CASE WHEN (SELECT count(*) FROM test) = 0 THEN NULL
            ELSE (SELECT count(*) FROM test WHERE prediction = label)::DOUBLE / (SELECT count(*) FROM test) END AS accuracy
