-- uses: good_vectors
SELECT extractor, slide, max(n) AS n_tiles, list(mean ORDER BY place) AS mean_features
FROM (
    SELECT extractor, slide, place, count(*) AS n, avg(v) AS mean
    FROM (SELECT *, unnest(vector) AS v, generate_subscripts(vector, 1) AS place FROM good_vectors)
    GROUP BY ALL
)
GROUP BY extractor, slide
