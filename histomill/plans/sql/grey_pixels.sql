SELECT slide, grid_x, grid_y,
       (299 * ('0x' || rgb[1:2])::INT + 587 * ('0x' || rgb[3:4])::INT
        + 114 * ('0x' || rgb[5:6])::INT) // 1000 AS level
FROM (
    SELECT slide, grid_x, grid_y, unnest(regexp_extract_all(hex(pixels), '.{6}')) AS rgb
    FROM (SELECT DISTINCT * FROM slide_tiles)
    WHERE tile_px > 0 AND octet_length(pixels) = 3 * tile_px ** 2
)
