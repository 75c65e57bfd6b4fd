"""Named jobs over a folder of raw tables.

Each job is a function ``(spark, folder, ...)`` returning a DataFrame. Jobs
that must store something on the way (rejects, snapshots, models, exports)
write it below the cluster's shared folder (``spark.checkpoint.dir``) and
return a DataFrame over what they wrote or computed.

Where a job's result can be stated in plain SQL, the SQL sits beside it as a
module constant: it runs on DuckDB over the same tables and serves as an
independent statement of what the job returns.
"""
