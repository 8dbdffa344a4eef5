-- with: extract, user_session
SELECT * FROM user_session
