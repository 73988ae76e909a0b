"""The batch jobs. Each takes a session and the folder of input tables and returns its result.

Jobs that keep tables take an `output` folder too. A `.sql` file beside a job states the same
result independently for DuckDB, and the tests compare the two.
"""
