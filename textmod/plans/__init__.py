"""Ready-made jobs.  Each takes a session and a folder of Parquet input tables and returns
the job's report as a DataFrame; jobs that publish files write them below the session's
checkpoint root and return what they wrote, read back."""
