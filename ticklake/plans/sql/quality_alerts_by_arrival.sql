SELECT * FROM quality_windows
