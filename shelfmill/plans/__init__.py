"""Table and extract definitions, and the lazy DataFrames used as job inputs."""
