-- Per hot tag and week: questions, answers and distinct up and down votes on the tag's posts.
WITH hot AS (SELECT tag_name FROM tags ORDER BY count DESC, tag_name LIMIT 10),
qt AS (
  SELECT DISTINCT q.id, t.tag, CAST(floor((floor(epoch_us(q.creation_date) / 86400000000.0) - 14091) / 7) AS INTEGER) AS week
  FROM posts_questions q, unnest(string_split(q.tags, '|')) AS t(tag) WHERE t.tag IN (SELECT tag_name FROM hot)
),
ans AS (
  SELECT a.id, qt.tag, CAST(floor((floor(epoch_us(a.creation_date) / 86400000000.0) - 14091) / 7) AS INTEGER) AS week
  FROM posts_answers a JOIN qt ON qt.id = a.parent_id
),
posts AS (SELECT id, tag FROM qt UNION ALL SELECT id, tag FROM ans),
vt AS (
  SELECT p.tag, CAST(floor((floor(epoch_us(v.creation_date) / 86400000000.0) - 14091) / 7) AS INTEGER) AS week, v.vote_type_id
  FROM (SELECT DISTINCT id, post_id, vote_type_id, creation_date FROM votes WHERE vote_type_id IN (2, 3)) v
  JOIN posts p ON p.id = v.post_id
),
u AS (
  SELECT tag, week, 1 AS q, 0 AS a, 0 AS up, 0 AS down FROM qt
  UNION ALL SELECT tag, week, 0, 1, 0, 0 FROM ans
  UNION ALL SELECT tag, week, 0, 0, CASE WHEN vote_type_id = 2 THEN 1 ELSE 0 END, CASE WHEN vote_type_id = 3 THEN 1 ELSE 0 END FROM vt
)
SELECT tag, week, CAST(sum(q) AS BIGINT) AS questions, CAST(sum(a) AS BIGINT) AS answers,
       CAST(sum(up) AS BIGINT) AS up_votes, CAST(sum(down) AS BIGINT) AS down_votes
FROM u GROUP BY tag, week
