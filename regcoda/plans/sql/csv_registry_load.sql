SELECT * FROM registry_vars
