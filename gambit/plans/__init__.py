"""Named analyses composed from the operators. Every query function takes
``(spark, data_dir)`` and returns a lazy DataFrame over the tables in
``data_dir``; parameters have keyword defaults."""
