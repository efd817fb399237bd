"""DuckDB SQL equivalent of the image index query."""

FOLDER_INDEX = """
WITH files AS (
    SELECT dataset, file_path, split_part(file_path, '/', 1) AS subset, split_part(file_path, '/', 2) AS class_name
    FROM (SELECT 'xray' AS dataset, file_path FROM xray_files UNION ALL SELECT 'card', file_path FROM card_files)
    WHERE len(string_split(file_path, '/')) = 3 AND file_path ILIKE '%.bmp'
),
classes AS (
    SELECT *, (row_number() OVER (PARTITION BY dataset ORDER BY class_name) - 1)::INT AS class_id
    FROM (SELECT DISTINCT dataset, class_name FROM files WHERE subset = 'train')
)
SELECT dataset, file_path, subset, class_name, coalesce(class_id, -1) AS class_id,
    count(*) OVER (PARTITION BY dataset, subset) AS subset_size,
    count(*) OVER (PARTITION BY dataset, subset, class_name) AS class_size
FROM files LEFT JOIN classes USING (dataset, class_name)
"""
