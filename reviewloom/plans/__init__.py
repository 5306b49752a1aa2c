"""Jobs: each reads the tables of one data folder and returns its result DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame``. Jobs
whose purpose includes storing a table write it under the session's shared
folder (see :mod:`reviewloom.session`) and return what they read back.
"""
