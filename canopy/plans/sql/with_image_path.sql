-- Every manifest row with root '/data/train_images/' joined to image_id as a POSIX path.
SELECT row_no, image_id,
       CASE WHEN starts_with(image_id, '/') THEN image_id
            ELSE '/data/train_images/' || image_id END AS image_path
FROM train_manifest
