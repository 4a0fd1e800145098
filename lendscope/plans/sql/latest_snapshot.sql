WITH {clean_panel}
SELECT * FROM snap
