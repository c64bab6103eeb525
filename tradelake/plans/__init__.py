"""Runnable jobs: each reads the input tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir)``. Jobs that store
tables write them under a fresh folder of the session's shared work folder
(see ``tradelake.sources.lake.shared_root``) and return what they stored,
read back from storage.
"""
