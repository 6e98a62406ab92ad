"""End-to-end jobs. Each public job takes ``(spark, base_dir)``, where ``base_dir`` is a
folder of Parquet tables (``quotes.parquet``, ``post_lines.parquet``, ...), and returns a
DataFrame. Jobs that write outputs put them under :func:`kestrel.session.job_dir`.

Where a job's result can be stated in SQL, the module keeps that SQL beside the job as a
constant named ``<JOB>_SQL``; it runs on DuckDB over the same tables and serves as an
independent check of the Spark plan.
"""
