-- with: clean_arrivals, arrivals_local
SELECT * FROM arrivals_local
