"""Jobs: each public function takes ``(spark, data_dir)``, reads the stored
tables under ``data_dir`` and returns its result DataFrame.  Module-level
``*_SQL`` constants state the same results in plain SQL over the tables
(registered as views under their names); the tests compare each job with its SQL."""
