"""End-to-end jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``."""
