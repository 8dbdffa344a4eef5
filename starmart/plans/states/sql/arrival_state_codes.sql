SELECT DISTINCT i94addr FROM arrivals ORDER BY i94addr NULLS LAST
