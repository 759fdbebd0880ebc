SELECT * FROM gold_after_correction WHERE color = 'yellow'
