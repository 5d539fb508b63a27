SELECT * FROM exported_panel WHERE category = 'Rentals'
