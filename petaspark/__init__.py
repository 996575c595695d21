"""petaspark: a Spark-native engine that merges field-activity reports into one geolocated table.

Feeds (a REST API, a report database, a hand-kept sheet and survey workbooks) are aligned to one
activity schema, de-duplicated against the target table, geocoded through a gazetteer, placed in
their village with a grid-indexed point-in-polygon join and published for a map dashboard.
Everything is expressed with the DataFrame API so Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
