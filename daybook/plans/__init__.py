"""Jobs: the incident, delay and sales jobs, training runs and stored-table SQL."""
