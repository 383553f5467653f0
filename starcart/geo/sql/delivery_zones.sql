WITH RECURSIVE dense AS (
    SELECT CAST(floor(lat * 16) AS INT) AS cell_y, CAST(floor(lng * 16) AS INT) AS cell_x,
           count(*) AS point_count
    FROM (SELECT DISTINCT lat, lng FROM points) GROUP BY ALL HAVING count(*) >= 5
),
reached(cell_y, cell_x, other_y, other_x, other_points) AS (
    SELECT cell_y, cell_x, cell_y, cell_x, point_count FROM dense
    UNION
    SELECT reached.cell_y, reached.cell_x, dense.cell_y, dense.cell_x, dense.point_count
    FROM reached JOIN dense ON dense.cell_y BETWEEN other_y - 1 AND other_y + 1
                           AND dense.cell_x BETWEEN other_x - 1 AND other_x + 1
)
SELECT cell_y, cell_x, point_count, min(other_y) AS zone_y,
       first(other_x ORDER BY other_y, other_x) AS zone_x, count(*) AS zone_cells,
       CAST(sum(other_points) AS BIGINT) AS zone_points
FROM dense JOIN reached USING (cell_y, cell_x)
GROUP BY cell_y, cell_x, point_count
