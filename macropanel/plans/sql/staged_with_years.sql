SELECT * FROM staged_panel WHERE year IS NOT NULL
