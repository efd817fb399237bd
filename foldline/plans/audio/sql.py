"""DuckDB reference SQL for the audio manifest."""

MANIFEST_SQL = """
WITH files AS (SELECT *, string_split(file_path, '/') AS parts FROM audio_files WHERE file_path LIKE '%/%.wav'),
matched AS (
    SELECT 1 AS pattern_no, * FROM files WHERE parts[1] = 'train_audio'
    UNION ALL
    SELECT 2, * FROM files WHERE ends_with(parts[1], '_audio')
)
SELECT pattern_no, file_path, parts[-2] AS label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_id,
    octet_length(content) AS size_bytes
FROM matched
"""
