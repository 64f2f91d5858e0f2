SELECT c.comment_id, l.label
FROM (SELECT DISTINCT comment_id FROM user_comments WHERE split = 'train') c
JOIN comment_labels l USING (comment_id)
