"""End-to-end jobs. Each reads its tables from a data directory and returns a DataFrame.

Jobs that write take the warehouse directory as ``output``. If it is omitted, the job is a trial run:
it writes to the cluster's checkpoint directory, and its files last only as long as the application.
"""
