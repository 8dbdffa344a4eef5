SELECT * EXCLUDE (dtadfile_text, dtaddto_text) FROM clean_arrivals
WHERE dtaddto_text <> 'D/S' AND i94addr IN (SELECT state_code FROM clean_cities)
