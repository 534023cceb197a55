"""Ready-to-run queries: each takes a SparkSession and a directory of landing tables and returns a DataFrame.

A plan only wires sources to jobs and reports. Plans that write data use a new scratch lake under the session's
``spark.checkpoint.dir`` and return the written data; the CLI runs the same jobs against a persistent lake.
A ``.sql`` file next to a plan independently defines its expected result, and the tests compare the two.
"""
