SELECT line_id, body FROM feed_lines WHERE user_id IS NULL
