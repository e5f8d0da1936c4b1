-- Rows read and kept per source table: one kept row per vote or comment id, every other row kept.
SELECT 'users' AS table_name, count(*) AS rows_read, count(*) AS rows_kept FROM users
UNION ALL SELECT 'posts_questions', count(*), count(*) FROM posts_questions
UNION ALL SELECT 'posts_answers', count(*), count(*) FROM posts_answers
UNION ALL SELECT 'votes', count(*), count(DISTINCT id) FROM votes
UNION ALL SELECT 'comments', count(*), count(DISTINCT id) FROM comments
UNION ALL SELECT 'tags', count(*), count(*) FROM tags
