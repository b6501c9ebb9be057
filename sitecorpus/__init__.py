"""sitecorpus: company web sites and report archives as versioned, queryable Spark tables.

Every job is a function from DataFrames to a DataFrame.  ``plans.queries``
wires the jobs to a folder of Parquet tables; ``operators`` holds the jobs;
``functions`` the reusable Column expressions; ``sources`` the readers;
``streaming`` the micro-batch ingest.
"""

__version__ = "0.1.0"
