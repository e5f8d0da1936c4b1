-- Word entropy, word count and distinct words of answers within 120 days of sign-up.
WITH ea AS (
  SELECT * FROM (
    SELECT a.id, a.owner_user_id, a.parent_id, u.creation_date,
           CAST(trunc((epoch_us(a.creation_date) - epoch_us(u.creation_date)) / 86400000000.0) AS BIGINT) AS span
    FROM posts_answers a JOIN users u ON u.id = a.owner_user_id
    WHERE a.community_owned_date IS NULL AND u.creation_date <= TIMESTAMPTZ '2010-04-10 00:00:00+00'
  ) WHERE span BETWEEN 0 AND 600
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
)
SELECT id, entropy, word_cnt, body_len FROM cq
