"""End-to-end jobs. Each job takes DataFrames (or a folder of tables) and
returns a DataFrame; jobs that publish write through ``sources.publish``."""
