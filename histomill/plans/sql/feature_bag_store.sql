-- uses: good_vectors
SELECT extractor, slide,
       count(*) AS n_tiles,
       max(len(vector))::INT AS num_features,
       4 * n_tiles * num_features AS payload_bytes,
       avg(sqrt(list_dot_product(vector, vector))) AS mean_norm
FROM good_vectors
GROUP BY extractor, slide
