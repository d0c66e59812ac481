"""End-to-end jobs.  Each takes a Spark session and the folder holding the
input tables, and returns the job's result as a DataFrame."""
