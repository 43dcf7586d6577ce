"""End-to-end jobs that select calculations, then compute, validate and publish results.

Each takes a session, a source and keyword options, and returns its main result. If a job needs an
output `folder` and none is given, it writes to a new one under `spark.checkpoint.dir`.
"""
