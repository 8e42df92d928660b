-- Logits of the first stored checkpoint (by run_id, fold, epoch) on every pooled feature map.
WITH pooled AS (
  SELECT fmap_id, image_id,
       CASE WHEN fmap IS NOT NULL AND channels > 0 AND height * width > 0
                 AND len(fmap) = channels * height * width AND list_count(fmap) = len(fmap)
                 AND list_bool_and(list_transform(fmap, lambda v: isfinite(v)))
            THEN list_transform(range(channels), lambda c: list_sum(list_transform(
                 fmap[c * height * width + 1 : (c + 1) * height * width], lambda v: CAST(v AS DOUBLE)))
                 / (height * width)) END AS features
  FROM feature_maps
), ck AS (
  SELECT run_id, fold, epoch FROM head_weights ORDER BY run_id, fold, epoch LIMIT 1
), w AS (
  SELECT DISTINCT class_id, weights, bias FROM head_weights JOIN ck USING (run_id, fold, epoch)
), products AS (
  SELECT p.fmap_id, w.class_id,
         list_sum(list_transform(range(len(w.weights)), lambda i: p.features[i + 1] * w.weights[i + 1]))
           + w.bias AS z
  FROM pooled p, w WHERE p.features IS NOT NULL AND len(p.features) = len(w.weights)
)
SELECT p.fmap_id, p.image_id,
       (SELECT list(z ORDER BY class_id) FROM products q WHERE q.fmap_id = p.fmap_id) AS logits
FROM pooled p
