-- with: extract
SELECT * FROM extract
