-- For each target tag, questions related to it and their largest relation weight above 0.4.
WITH freq AS (
  SELECT tag_name, count FROM tags
  WHERE count > 0
),
tar AS (SELECT tag_name FROM freq ORDER BY count DESC, tag_name LIMIT 10),
pieces AS (SELECT q.id, t.tag FROM posts_questions q, unnest(list_distinct(string_split(q.tags, '|'))) AS t(tag)),
cooc AS (
  SELECT s.tag AS src, t.tag AS tar, count(*) AS n
  FROM pieces s JOIN freq ON freq.tag_name = s.tag JOIN pieces t ON t.id = s.id JOIN tar ON tar.tag_name = t.tag
  GROUP BY s.tag, t.tag
),
rel AS (
  SELECT src AS source, tar AS target, round(n / c.count, 3) AS weight
  FROM cooc JOIN tags c ON c.tag_name = cooc.src WHERE n / c.count > 0.2
)
SELECT rel.target AS tag, q.id, any_value(q.owner_user_id) AS user_id, any_value(q.creation_date) AS creation_date,
       max(rel.weight) AS weight
FROM posts_questions q, unnest(string_split(q.tags, '|')) AS t(tag), rel
WHERE rel.source = t.tag AND rel.weight > 0.4 AND q.community_owned_date IS NULL
  AND ((q.answer_count IS NOT NULL AND q.answer_count <> 0) OR (q.comment_count IS NOT NULL AND q.comment_count <> 0))
GROUP BY rel.target, q.id
