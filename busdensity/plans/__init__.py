"""Complete jobs over a folder of landed tables.

Every job here takes ``(spark, root)``, where ``root`` holds the landed tables
as ``<root>/<table>.parquet``, and returns a DataFrame.  Jobs that publish
write under a fresh folder of the shared checkpoint root.
"""
