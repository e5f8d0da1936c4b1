-- Catalogue count against the number of questions carrying each tag name.
WITH carried AS (
  SELECT tag AS tag_name, count(*) AS questions
  FROM (SELECT DISTINCT q.id, t.tag FROM posts_questions q, unnest(string_split(q.tags, '|')) AS t(tag))
  GROUP BY tag
)
SELECT coalesce(c.tag_name, q.tag_name) AS tag_name, c.count, CAST(coalesce(q.questions, 0) AS BIGINT) AS questions,
       CASE WHEN c.count > 0 THEN round(coalesce(q.questions, 0) / c.count, 3) END AS self_weight,
       coalesce(c.count = coalesce(q.questions, 0), false) AS consistent
FROM tags c FULL OUTER JOIN carried q ON q.tag_name = c.tag_name
