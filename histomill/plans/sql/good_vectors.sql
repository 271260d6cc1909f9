SELECT DISTINCT extractor, slide, grid_x, grid_y, features::DOUBLE[] AS vector
FROM tile_features JOIN extractors USING (extractor)
WHERE len(features) = num_features AND len([v FOR v IN features IF isfinite(v)]) = num_features
