WITH attached AS (
    SELECT c.comment_id
    FROM (SELECT DISTINCT comment_id FROM user_comments WHERE split = 'train') c
    JOIN comment_labels l USING (comment_id)
)
SELECT comment_id,
       CASE WHEN row_number() OVER (ORDER BY comment_id) <= 12000 THEN 'train' ELSE 'validation' END AS part
FROM attached
