"""adlytics: mobile-advertising log analytics on Spark DataFrames.

Ingest raw bid logs into a typed table, report request, bid, impression,
click and spend KPIs by any dimension, build weighted audience-tag
profiles, merge them across device IDs by connected components, count
points of interest in geocoder responses, and keep keyed stores up to date
in batch or streaming runs.

``functions``  column expressions (text rules, KPI rules, device IDs)
``sources``    readers, loaders, snapshot stores and sinks
``operators``  DataFrame-to-DataFrame jobs
``plans``      end-to-end jobs over a folder of tables
``streaming``  Structured Streaming versions of the incremental jobs
"""
