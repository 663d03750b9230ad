"""Jobs that validate their input and publish multiple tables."""
