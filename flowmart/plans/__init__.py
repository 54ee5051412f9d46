"""End-to-end jobs over a warehouse folder.  Each job takes ``(spark, folder)``
plus keyword parameters and returns a DataFrame."""
