SELECT * FROM exported_panel WHERE category = 'Home values'
