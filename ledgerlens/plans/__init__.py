"""Job plans: each function takes ``(spark, data_dir)``, reads the landing tables it needs from
``data_dir`` with declared schemas, and returns the job's result as a lazy DataFrame."""
