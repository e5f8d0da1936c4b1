-- Rankings with the owner of the accepted answer unless the asker wrote it.
WITH qws AS (
  SELECT a.id, count(*) FILTER (WHERE v.vote_type_id = 2) - count(*) FILTER (WHERE v.vote_type_id = 3) AS scores
  FROM (SELECT DISTINCT id, post_id, vote_type_id, creation_date FROM votes WHERE vote_type_id IN (2, 3)) v
  JOIN posts_answers a ON a.id = v.post_id JOIN posts_questions q ON q.id = a.parent_id
  WHERE CAST(trunc((epoch_us(v.creation_date) - epoch_us(q.creation_date)) / 86400000000.0) AS BIGINT) BETWEEN 0 AND 120
  GROUP BY a.id
),
ranks AS (
  SELECT parent_id, answer_id, owner_user_id,
         dense_rank() OVER (PARTITION BY parent_id ORDER BY score DESC, day) AS rank
  FROM (
    SELECT a.parent_id, a.id AS answer_id, a.owner_user_id, coalesce(qws.scores, 0) AS score,
           floor(epoch_us(a.creation_date) / 86400000000.0) AS day
    FROM posts_answers a JOIN users u ON u.id = a.owner_user_id
    LEFT JOIN qws ON qws.id = a.id
    WHERE a.creation_date >= u.creation_date AND a.creation_date <= TIMESTAMPTZ '2010-08-08 00:00:00+00'
  )
),
hot AS (SELECT tag_name FROM tags ORDER BY count DESC, tag_name LIMIT 10),
hotq AS (
  SELECT q.id, list_sort(list(t.tag)) AS tags
  FROM posts_questions q, unnest(string_split(q.tags, '|')) AS t(tag)
  JOIN hot ON hot.tag_name = t.tag
  WHERE q.community_owned_date IS NULL AND q.answer_count > 0
    AND q.creation_date <= TIMESTAMPTZ '2010-08-08 00:00:00+00'
  GROUP BY q.id
),
rankings AS (
  SELECT h.id, q.creation_date, h.tags,
         list(r.owner_user_id ORDER BY r.rank, r.owner_user_id, r.answer_id) AS rank_id,
         list(CAST(r.rank AS BIGINT) ORDER BY r.rank, r.owner_user_id, r.answer_id) AS rank,
         CAST(coalesce(any_value(q.owner_user_id), 0) AS BIGINT) AS asker_id,
         any_value(q.accepted_answer_id) AS accepted_answer_id
  FROM hotq h JOIN ranks r ON r.parent_id = h.id JOIN posts_questions q ON q.id = h.id
  GROUP BY h.id, q.creation_date, h.tags
),
accepted AS (
  SELECT r.id, r.creation_date, r.tags, r.rank_id, r.rank, r.asker_id, a.owner_user_id AS accept_id
  FROM rankings r LEFT JOIN posts_answers a ON a.id = r.accepted_answer_id AND a.owner_user_id <> r.asker_id
)
SELECT * FROM accepted
