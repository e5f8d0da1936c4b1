-- Early answers of cohort members to questions related to each cohort tag.
WITH ea AS (
  SELECT * FROM (
    SELECT a.id, a.owner_user_id, a.parent_id, u.creation_date,
           CAST(trunc((epoch_us(a.creation_date) - epoch_us(u.creation_date)) / 86400000000.0) AS BIGINT) AS span
    FROM posts_answers a JOIN users u ON u.id = a.owner_user_id
    WHERE a.community_owned_date IS NULL AND u.creation_date <= TIMESTAMPTZ '2010-04-10 00:00:00+00'
  ) WHERE span BETWEEN 0 AND 600
),
avs AS (
  SELECT ea.id, any_value(ea.owner_user_id) AS owner_user_id, any_value(ea.parent_id) AS parent_id,
         any_value(ea.creation_date) AS creation_date,
         count(*) FILTER (WHERE v.vote_type_id = 2) - count(*) FILTER (WHERE v.vote_type_id = 3) AS score600
  FROM ea JOIN (SELECT DISTINCT id, post_id, vote_type_id, creation_date FROM votes WHERE vote_type_id IN (1, 2, 3)) v
    ON v.post_id = ea.id
  WHERE CAST(trunc((epoch_us(v.creation_date) - epoch_us(ea.creation_date)) / 86400000000.0) AS BIGINT) BETWEEN 0 AND 600
  GROUP BY ea.id
),
hot AS (SELECT tag_name FROM tags ORDER BY count DESC, tag_name LIMIT 10),
cohort AS (
  SELECT t.tag, avs.owner_user_id AS user_id, any_value(avs.creation_date) AS creation_date,
         CAST(sum(avs.score600) AS BIGINT) AS score600
  FROM avs JOIN posts_questions q ON q.id = avs.parent_id AND q.community_owned_date IS NULL,
       unnest(list_distinct(string_split(q.tags, '|'))) AS t(tag)
  WHERE t.tag IN (SELECT tag_name FROM hot)
  GROUP BY t.tag, avs.owner_user_id
),
freq AS (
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
),
cleaned AS (
  SELECT a.id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           replace(lower(a.body), chr(10), ' '),
           '<(b|h)r>', ' ', 'g'),
           '(?s)<(kb|co|su|pr|a|bl)[^>]*>.*?</(kb|co|su|pr|a|bl)[^>]*>', ' ', 'g'),
           '</?[^<>]+>', ' ', 'g'),
           '[,.!?:;"''()&]', ' ', 'g'),
           ' {2,}', ' ', 'g') AS text
  FROM posts_answers a WHERE a.body IS NOT NULL AND a.id IN (SELECT id FROM ea WHERE span <= 120)
),
tf AS (
  SELECT id, w, count(*) AS cnt
  FROM cleaned, unnest(string_split(text, ' ')) AS t(w)
  WHERE length(w) > 0 AND NOT regexp_matches(w, '[^a-z]')
  GROUP BY id, w
),
cq AS (
  SELECT id, sum(-(cnt / tot) * log2(cnt / tot)) + 0.0 AS entropy, CAST(sum(cnt) AS BIGINT) AS word_cnt,
         count(*) AS body_len
  FROM (SELECT id, cnt, sum(cnt) OVER (PARTITION BY id) AS tot FROM tf)
  GROUP BY id
),
ascores AS (
  SELECT ea.id, ea.span, ea.owner_user_id, ea.parent_id,
         CAST(coalesce(s.score120, 0) AS BIGINT) AS score, CAST(coalesce(s.acception, 0) AS BIGINT) AS acception
  FROM ea LEFT JOIN (
    SELECT ea.id,
           count(*) FILTER (WHERE v.vote_type_id = 2 AND vs <= 120) - count(*) FILTER (WHERE v.vote_type_id = 3 AND vs <= 120) AS score120,
           count(*) FILTER (WHERE v.vote_type_id = 1) AS acception
    FROM ea JOIN (
      SELECT DISTINCT id, post_id, vote_type_id, creation_date FROM votes WHERE vote_type_id IN (1, 2, 3)
    ) v ON v.post_id = ea.id,
    LATERAL (SELECT CAST(trunc((epoch_us(v.creation_date) - epoch_us(ea.creation_date)) / 86400000000.0) AS BIGINT) AS vs)
    WHERE vs BETWEEN 0 AND 600
    GROUP BY ea.id
  ) s ON s.id = ea.id
  WHERE ea.span BETWEEN 0 AND 120
),
relevance AS (
  SELECT rel.target AS tag, q.id, max(rel.weight) AS weight
  FROM posts_questions q, unnest(string_split(q.tags, '|')) AS t(tag), rel
  WHERE rel.source = t.tag AND rel.weight > 0.4 AND q.community_owned_date IS NULL
    AND ((q.answer_count IS NOT NULL AND q.answer_count <> 0) OR (q.comment_count IS NOT NULL AND q.comment_count <> 0))
  GROUP BY rel.target, q.id
),
activity AS (
  SELECT r.tag, a.id, a.owner_user_id, a.score, a.acception,
         coalesce(cq.entropy, 0.0) AS cont_entropy, CAST(coalesce(cq.word_cnt, 1) AS BIGINT) AS cont_cnt,
         CAST(coalesce(cq.body_len, 1) AS BIGINT) AS cont_len, a.span, r.weight
  FROM ascores a JOIN relevance r ON r.id = a.parent_id
  LEFT JOIN cq ON cq.id = a.id
  WHERE EXISTS (SELECT 1 FROM cohort c WHERE c.tag = r.tag AND c.user_id = a.owner_user_id)
)
SELECT * FROM activity
