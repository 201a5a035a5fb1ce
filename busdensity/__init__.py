"""Bus arrival density on Spark.

Turns landed polls of a live bus-arrival feed and a catalogue of stops into
per-area counts of buses arriving soon.  The package is organised as:

* ``sources``   readers and writers for the landed tables and published outputs
* ``functions`` column expressions (great-circle distance, colours, times, text)
* ``operators`` DataFrame -> DataFrame building blocks (enrichment, density,
                catalogue checks, stop discovery, nearest labelled stop)
* ``clustering`` distributed DBSCAN, Ward agglomeration and k-means of stops
* ``plans``     complete jobs over a folder of landed tables
* ``streaming`` Structured Streaming versions of the snapshot, density,
                discovery and message-logging jobs
"""

__version__ = "0.1.0"
