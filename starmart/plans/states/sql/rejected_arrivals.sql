-- with: clean_arrivals
SELECT cicid, i94addr, dtadfile_text, dtaddto_text,
       CASE WHEN dtadfile_text IS NOT NULL AND dtadfile IS NULL THEN 'dtadfile'
            WHEN dtaddto_text IS NOT NULL AND dtaddto IS NULL THEN 'dtaddto'
            WHEN i94yr IS NULL THEN 'i94yr' WHEN i94mon IS NULL THEN 'i94mon' WHEN i94mode IS NULL THEN 'i94mode'
            WHEN i94bir IS NULL THEN 'i94bir' WHEN i94visa IS NULL THEN 'i94visa' WHEN count IS NULL THEN 'count'
            WHEN biryear IS NULL THEN 'biryear' END AS reason
FROM clean_arrivals
WHERE dtaddto_text IS DISTINCT FROM 'D/S'
  AND ((dtadfile_text IS NOT NULL AND dtadfile IS NULL) OR (dtaddto_text IS NOT NULL AND dtaddto IS NULL)
       OR i94yr IS NULL OR i94mon IS NULL OR i94mode IS NULL OR i94bir IS NULL OR i94visa IS NULL
       OR count IS NULL OR biryear IS NULL)
