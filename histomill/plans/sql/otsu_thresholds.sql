-- uses: grey_pixels
WITH splits AS (
    SELECT slide, level,
           sum(count(*)) OVER up_to AS n_dark,
           sum(count(*)) OVER whole AS n_all,
           sum(sum(level)) OVER up_to * n_all - sum(sum(level)) OVER whole * n_dark AS gap,
           nullif(n_dark * (n_all - n_dark), 0) AS pairs
    FROM grey_pixels
    GROUP BY slide, level
    WINDOW whole AS (PARTITION BY slide), up_to AS (PARTITION BY slide ORDER BY level)
)
SELECT slide,
       n_all::BIGINT AS n_pixels,
       CASE WHEN pairs IS NOT NULL THEN level END AS threshold,
       CASE WHEN pairs IS NOT NULL THEN n_dark / n_all END AS tissue_share
FROM splits
QUALIFY row_number() OVER (
    PARTITION BY slide
    ORDER BY gap * gap // pairs DESC NULLS LAST, gap * gap % pairs / pairs DESC, level
) = 1
