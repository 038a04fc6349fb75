"""End-to-end jobs composed from the operators.

Functions named ``run_*`` take explicit input, model and output paths. Reports take ``(spark, data_dir)``,
read the standard tables from the data directory, and write any output to the shared directory. Where a report
can be expressed in SQL, ``sql/`` holds the equivalent query and the tests compare the two.
"""
