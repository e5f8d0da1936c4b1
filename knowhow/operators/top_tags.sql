-- The ten catalogue tags with the largest count, ties by name.
SELECT tag_name, count FROM tags ORDER BY count DESC, tag_name LIMIT 10
