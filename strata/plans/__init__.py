"""End-to-end jobs: read the input tables, run the operators, write the results.

Each job takes the Spark session and the folder holding the input tables;
jobs that persist results also take ``out_dir`` (default: a folder below
the session's shared ``spark.checkpoint.dir``). A job returns its result as a
DataFrame, read back from what it wrote when it writes anything.
"""
