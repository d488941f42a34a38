"""Jobs: each reads the landing tables under a data folder, composes
operators and returns (or writes) the result.  Every public function here
takes ``(spark, data_dir)``."""
