-- Hot tags, sorted, of answered non-community questions asked by 2010-08-08.
WITH hot AS (SELECT tag_name FROM tags ORDER BY count DESC, tag_name LIMIT 10)
SELECT q.id, list_sort(list(t.tag)) AS tags
FROM posts_questions q, unnest(string_split(q.tags, '|')) AS t(tag)
JOIN hot ON hot.tag_name = t.tag
WHERE q.community_owned_date IS NULL AND q.answer_count > 0
  AND q.creation_date <= TIMESTAMPTZ '2010-08-08 00:00:00+00'
GROUP BY q.id
