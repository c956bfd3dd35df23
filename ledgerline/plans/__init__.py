"""Jobs over stored tables: each reads the tables of a folder and returns its result.

Every job has the signature ``job(spark, folder, **params) -> DataFrame``.
Jobs that must leave tables behind write them under a fresh folder of the
session's shared work root (``spark.checkpoint.dir``) unless a ``target``
is given, and return what they wrote, read back.
"""
