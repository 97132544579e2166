"""Named queries. Each takes a SparkSession and the input table folder, and returns a DataFrame.

Queries that run a job write its output to a new folder under the cluster's shared folder. To choose
the output location, call the job directly or use the CLI.
"""
