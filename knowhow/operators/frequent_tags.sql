-- Catalogue tags above the frequent-tag minimum (0 in small extracts).
SELECT tag_name, count FROM tags
WHERE count > 0
