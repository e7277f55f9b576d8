"""End-to-end jobs that read the tables, run the operators and write results."""
