SELECT * EXCLUDE (dtadfile_text, dtaddto_text) FROM clean_arrivals
WHERE dtaddto_text IS DISTINCT FROM 'D/S'
  AND NOT (dtadfile_text IS NOT NULL AND dtadfile IS NULL)
  AND NOT (dtaddto_text IS NOT NULL AND dtaddto IS NULL)
  AND i94yr IS NOT NULL AND i94mon IS NOT NULL AND i94mode IS NOT NULL AND i94bir IS NOT NULL
  AND i94visa IS NOT NULL AND count IS NOT NULL AND biryear IS NOT NULL
