"""End-to-end batch jobs. Each job takes a session and the folder holding the
input tables (``uplinks.parquet``, ``sensor_history.parquet``, ...) and
returns a DataFrame; jobs that maintain stored tables write them under the
session's checkpoint folder."""
