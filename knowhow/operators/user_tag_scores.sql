-- Summed 600-day net votes per answer owner and hot tag of the answered (non-community) question.
WITH ea AS (
  SELECT id, span, creation_date, owner_user_id, parent_id FROM (
    SELECT a.id, a.owner_user_id, a.parent_id,
           CAST(trunc((epoch_us(a.creation_date) - epoch_us(u.creation_date)) / 86400000000.0) AS BIGINT) AS span,
           u.creation_date
    FROM posts_answers a JOIN users u ON u.id = a.owner_user_id
    WHERE a.community_owned_date IS NULL AND u.creation_date <= TIMESTAMPTZ '2010-04-10 00:00:00+00'
  ) WHERE span BETWEEN 0 AND 600
), v AS (
  SELECT DISTINCT id, post_id, vote_type_id, creation_date FROM votes WHERE vote_type_id IN (1, 2, 3)
), s AS (
  SELECT ea.id, any_value(ea.owner_user_id) AS owner_user_id, any_value(ea.parent_id) AS parent_id,
         any_value(ea.creation_date) AS creation_date,
         count(*) FILTER (WHERE v.vote_type_id = 2) - count(*) FILTER (WHERE v.vote_type_id = 3) AS score600
  FROM ea JOIN v ON v.post_id = ea.id
  WHERE CAST(trunc((epoch_us(v.creation_date) - epoch_us(ea.creation_date)) / 86400000000.0) AS BIGINT) BETWEEN 0 AND 600
  GROUP BY ea.id
), hot AS (
  SELECT tag_name FROM tags ORDER BY count DESC, tag_name LIMIT 10
), qt AS (
  SELECT q.id, t.tag FROM posts_questions q, unnest(list_distinct(string_split(q.tags, '|'))) AS t(tag)
  WHERE q.community_owned_date IS NULL
)
SELECT qt.tag, s.owner_user_id AS user_id, any_value(s.creation_date) AS creation_date,
       CAST(sum(s.score600) AS BIGINT) AS score600
FROM s JOIN qt ON qt.id = s.parent_id JOIN hot ON hot.tag_name = qt.tag
GROUP BY qt.tag, s.owner_user_id
