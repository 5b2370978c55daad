"""Batch jobs.

Every job takes a Spark session and the input table directory, and returns its result as a DataFrame.
Jobs that write output also take ``out_dir``. If it is omitted, they perform a dry run that writes to
temporary storage, which lasts for the lifetime of the Spark application.
"""
