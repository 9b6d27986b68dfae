SELECT * FROM host_profile
