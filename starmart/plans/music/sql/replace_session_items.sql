-- with: extract, session_item
SELECT * FROM session_item
