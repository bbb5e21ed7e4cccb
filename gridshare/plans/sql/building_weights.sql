SELECT * EXCLUDE (res_percent) FROM mixed_use_weights WHERE res_percent = 80
