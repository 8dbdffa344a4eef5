-- with: staged_events, staged_songs, warehouse_fact
SELECT * FROM warehouse_fact
