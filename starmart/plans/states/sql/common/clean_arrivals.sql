SELECT CAST(CAST(trunc(cicid) AS BIGINT) AS VARCHAR) AS cicid,
       TRY_CAST(trunc(i94yr) AS INTEGER) AS i94yr, TRY_CAST(trunc(i94mon) AS INTEGER) AS i94mon,
       CAST(CAST(trunc(i94cit) AS BIGINT) AS VARCHAR) AS i94cit,
       CAST(CAST(trunc(i94res) AS BIGINT) AS VARCHAR) AS i94res, i94port,
       DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrdate,
       TRY_CAST(trunc(i94mode) AS INTEGER) AS i94mode, i94addr,
       DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS depdate,
       TRY_CAST(trunc(i94bir) AS INTEGER) AS i94bir, TRY_CAST(trunc(i94visa) AS INTEGER) AS i94visa,
       TRY_CAST(trunc(count) AS INTEGER) AS count,
       CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) AS dtadfile, entdepa, entdepd, matflag,
       TRY_CAST(trunc(biryear) AS INTEGER) AS biryear,
       CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS dtaddto, gender, airline,
       CAST(CAST(trunc(admnum) AS BIGINT) AS VARCHAR) AS admnum, fltno, visatype,
       dtadfile AS dtadfile_text, dtaddto AS dtaddto_text
FROM arrivals
