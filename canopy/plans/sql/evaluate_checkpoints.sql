-- Cross-entropy, accuracy and macro-F1 of every valid stored checkpoint on its fold's labelled rows.
WITH valid AS (
  SELECT row_no, image_id, CAST(substr(t, 1, 1) AS INTEGER) AS label, source
  FROM (SELECT *, regexp_replace(label, '^\s+|\s+$', '', 'g') AS t FROM train_manifest)
  WHERE regexp_full_match(t, '[0-4](\.0)?')
), image_labels AS (
  SELECT image_id, min(label) AS label FROM valid GROUP BY image_id HAVING min(label) = max(label)
), ordered AS (
  SELECT *, (row_number() OVER (ORDER BY md5('42:' || CAST(row_no AS VARCHAR)), row_no) - 1)::BIGINT
              AS position
  FROM valid
), cls AS (
  SELECT label, count(*) AS n, min(position) AS first_pos FROM ordered GROUP BY label
), offs AS (
  SELECT label, n, coalesce(sum(n) OVER (ORDER BY first_pos ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING), 0) AS o FROM cls
), bounds AS (
  SELECT label, f, sum(floor((o + n - 1 - g) / 5) - floor((o - 1 - g) / 5)) AS fold_end
  FROM offs, range(5) fs(f), range(5) gs(g) WHERE g <= f GROUP BY label, f
), ranked AS (
  SELECT ordered.*, row_number() OVER (PARTITION BY label ORDER BY position) - 1 AS r FROM ordered
), folds AS (
  SELECT ranked.row_no, ranked.image_id,
         CASE WHEN starts_with(ranked.image_id, '/') THEN ranked.image_id
              ELSE '/data/train_images/' || ranked.image_id END AS image_path,
         ranked.label, ranked.position,
         (SELECT count(*) FROM bounds b WHERE b.label = ranked.label AND b.fold_end <= ranked.r)::INTEGER
           AS fold
  FROM ranked
), pooled AS (
  SELECT fmap_id, image_id,
       CASE WHEN fmap IS NOT NULL AND channels > 0 AND height * width > 0
                 AND len(fmap) = channels * height * width AND list_count(fmap) = len(fmap)
                 AND list_bool_and(list_transform(fmap, lambda v: isfinite(v)))
            THEN list_transform(range(channels), lambda c: list_sum(list_transform(
                 fmap[c * height * width + 1 : (c + 1) * height * width], lambda v: CAST(v AS DOUBLE)))
                 / (height * width)) END AS features
  FROM feature_maps
), feats AS (
  SELECT image_id, arg_min(features, fmap_id) AS features
  FROM pooled WHERE features IS NOT NULL GROUP BY image_id
), vrows AS (
  SELECT f.row_no, f.fold, f.label, x.features
  FROM folds f JOIN image_labels USING (image_id) JOIN feats x USING (image_id)
), hw AS (
  SELECT DISTINCT ON (run_id, fold, epoch, class_id) * FROM head_weights
), ck AS (
  SELECT run_id, fold, epoch, max(len(weights)) AS dim FROM hw GROUP BY run_id, fold, epoch
  HAVING count(*) = 5 AND min(class_id) = 0 AND max(class_id) = 4
     AND min(len(weights)) = max(len(weights))
), products AS (
  SELECT c.run_id, c.fold, c.epoch, r.row_no, r.label, h.class_id,
         list_sum(list_transform(range(c.dim), lambda i: r.features[i + 1] * h.weights[i + 1])) + h.bias
           AS z
  FROM ck c JOIN vrows r ON r.fold = c.fold AND len(r.features) = c.dim
  JOIN hw h ON h.run_id = c.run_id AND h.fold = c.fold AND h.epoch = c.epoch
), rowz AS (
  SELECT run_id, fold, epoch, row_no, any_value(label) AS label, list(z ORDER BY class_id) AS z
  FROM products GROUP BY run_id, fold, epoch, row_no
), scored AS (
  SELECT *, true AS ok, list_position(z, list_max(z)) - 1 AS pred,
         list_max(z) + ln(list_sum(list_transform(z, lambda v: exp(v - list_max(z))))) - z[label + 1] AS ce
  FROM rowz
), classes AS (
  SELECT DISTINCT run_id, fold, epoch, label AS class_id FROM scored WHERE ok
  UNION SELECT DISTINCT run_id, fold, epoch, pred AS class_id FROM scored WHERE ok
), per_class AS (
  SELECT c.run_id, c.fold, c.epoch, c.class_id::INTEGER AS class_id,
         count(*) FILTER (WHERE s.label = c.class_id)::BIGINT AS support,
         count(*) FILTER (WHERE s.pred = c.class_id)::BIGINT AS predicted,
         count(*) FILTER (WHERE s.label = c.class_id AND s.pred = c.class_id)::BIGINT AS tp
  FROM classes c JOIN scored s USING (run_id, fold, epoch)
  WHERE s.ok GROUP BY c.run_id, c.fold, c.epoch, c.class_id
), macro AS (
  SELECT run_id, fold, epoch, avg(2.0 * tp / (support + predicted)) AS macro_f1,
         count(*)::INTEGER AS n_classes FROM per_class GROUP BY run_id, fold, epoch
), counts AS (
  SELECT run_id, fold, epoch, count(*) FILTER (WHERE ok)::BIGINT AS n_rows,
         count(*) FILTER (WHERE NOT ok)::BIGINT AS n_skipped,
         count(*) FILTER (WHERE ok AND pred = label)::BIGINT AS n_correct
  FROM scored GROUP BY run_id, fold, epoch
)
SELECT k.run_id, k.fold, k.epoch, coalesce(c.n_rows, 0)::BIGINT AS n_rows,
       l.val_loss, CASE WHEN c.n_rows > 0 THEN c.n_correct / c.n_rows END AS accuracy,
       CASE WHEN c.n_rows > 0 THEN m.macro_f1 END AS macro_f1
FROM ck k LEFT JOIN counts c USING (run_id, fold, epoch)
LEFT JOIN (SELECT run_id, fold, epoch, avg(ce) AS val_loss FROM scored GROUP BY ALL) l
  USING (run_id, fold, epoch)
LEFT JOIN macro m USING (run_id, fold, epoch)
