"""End-to-end jobs, each taking a Spark session and a data folder."""
