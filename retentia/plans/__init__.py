"""Jobs: each function takes (spark, base_dir) - the folder holding the input tables as
``<name>.parquet`` - plus optional parameters, and returns its result as a DataFrame.
Jobs that write (tables, reports, models, streams) put their output below the shared folder
named by ``spark.checkpoint.dir``."""
