"""DataFrame-to-DataFrame jobs.  Each accepts and returns a DataFrame and composes with
``DataFrame.transform``; none collects rows to the driver."""
