"""Jobs: each reads the bronze folder it is given, builds models and writes them to their layer.

Every job takes ``(spark, source_dir)`` and returns a DataFrame; jobs that
persist tables accept ``lake_root`` and otherwise write below a fresh folder
inside the cluster's shared checkpoint folder.
"""
