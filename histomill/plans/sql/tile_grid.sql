SELECT slide, x::INT AS grid_x, y::INT AS grid_y,
       (x * step)::INT AS x_px, (y * step)::INT AS y_px, step::INT AS step_px
FROM (
    SELECT *, unnest(range(floor(height_px / step)::BIGINT)) AS y
    FROM (
        SELECT *, unnest(range(floor(width_px / step)::BIGINT)) AS x
        FROM (SELECT slide, width_px, height_px, floor(128 / mpp) AS step
              FROM slide_scans WHERE mpp > 0 AND NOT isnan(mpp))
        WHERE step > 0 AND width_px >= step AND height_px >= step
    )
)
