-- uses: tissue_tiles, feature_bag_store
WITH fresh AS (
    SELECT 'vit_large' AS extractor, slide, count(*) AS n_fresh FROM tissue_tiles GROUP BY slide
),
bags AS (SELECT * FROM feature_bag_store FULL JOIN fresh USING (extractor, slide))
SELECT extractor, slide,
       n_fresh IS NULL AND EXISTS (FROM bags WHERE n_fresh > 0 AND n_tiles > 0) AS moved,
       coalesce(n_fresh, n_tiles) AS n_tiles
FROM bags
