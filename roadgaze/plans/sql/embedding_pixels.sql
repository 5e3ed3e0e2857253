-- Embeddings quantised to 8x8 gray pixels.
WITH px AS (
    SELECT vec_id, label,
           CASE WHEN len(embedding) = 64 THEN 8 END AS width,
           CASE WHEN len(embedding) = 64 THEN 8 END AS height,
           list_transform(embedding, lambda x: least(255, greatest(0, floor((x::DOUBLE + 1) * 128)))::INTEGER) AS pixels
    FROM embeddings
    WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding)
)
SELECT vec_id, label, width, height, pixels FROM px
