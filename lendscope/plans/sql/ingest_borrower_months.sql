WITH {clean_panel}
SELECT * FROM p
