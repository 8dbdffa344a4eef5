SELECT * FROM (VALUES ('songs', 0::BIGINT, 0::BIGINT, true), ('artists', 0, 0, true), ('users', 0, 0, true))
  AS t(table_name, rows_added, rows_removed, passed)
