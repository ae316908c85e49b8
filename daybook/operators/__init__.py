"""DataFrame operators: cleaning, profiling, reports, numbering, features and networks."""
