SELECT *
FROM weights_load
WHERE version_id = (
    SELECT version_id FROM weight_files ORDER BY saved_at DESC, version_id DESC LIMIT 1
)
