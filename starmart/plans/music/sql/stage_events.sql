-- with: staged_events
SELECT * FROM staged_events
