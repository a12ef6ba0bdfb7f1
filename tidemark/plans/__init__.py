"""Jobs over a table folder.

Each public function taking ``(spark, base_dir)`` runs one job over the tables
stored in ``base_dir`` (``<table>.parquet`` each) and returns its result as a
DataFrame.  Jobs that persist outputs write them under a fresh run folder
inside the session's shared output folder and return what they wrote, read
back from storage.
"""
