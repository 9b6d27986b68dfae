SELECT * FROM combined_profile
