-- with: plays, user_versions
SELECT * FROM user_versions
