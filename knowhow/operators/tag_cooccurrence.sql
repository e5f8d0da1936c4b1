-- Questions per (frequent source tag, top-10 frequent target tag) pair, over all questions.
WITH freq AS (
  SELECT tag_name, count FROM tags
  WHERE count > 0
), tar AS (SELECT tag_name FROM freq ORDER BY count DESC, tag_name LIMIT 10),
p AS (SELECT q.id, t.tag FROM posts_questions q, unnest(list_distinct(string_split(q.tags, '|'))) AS t(tag))
SELECT s.tag AS src, t.tag AS tar, count(*) AS n
FROM p s JOIN freq ON freq.tag_name = s.tag
JOIN p t ON t.id = s.id JOIN tar ON tar.tag_name = t.tag
GROUP BY s.tag, t.tag
