"""End-to-end jobs: read a table directory, run operators, and write results."""
