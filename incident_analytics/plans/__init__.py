"""The named jobs, each ``job(spark, tables_dir) -> DataFrame``."""
