"""End-to-end jobs and the named reports built on them.

Every report function takes ``(spark, data_dir)``: the folder holding the input
tables. Jobs that write take explicit input and output locations.
"""
