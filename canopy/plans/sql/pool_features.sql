-- Mean of each channel of every feature map over its spatial positions.
SELECT fmap_id, image_id, backbone,
       CASE WHEN fmap IS NOT NULL AND channels > 0 AND height * width > 0
                 AND len(fmap) = channels * height * width AND list_count(fmap) = len(fmap)
                 AND list_bool_and(list_transform(fmap, lambda v: isfinite(v)))
            THEN list_transform(range(channels), lambda c: list_sum(list_transform(
                 fmap[c * height * width + 1 : (c + 1) * height * width], lambda v: CAST(v AS DOUBLE)))
                 / (height * width)) END AS features
FROM feature_maps
