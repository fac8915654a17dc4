"""fleetlake: vehicle-registration dumps and a car catalog turned into
checked fleet marts with PySpark.

``fleetlake.functions`` holds the text and value rules as Column functions,
``fleetlake.sources`` the readers and landing writers, ``fleetlake.operators``
the joins, aggregates, checks, profiles and reports, ``fleetlake.plans`` the
pipeline layers, whole runs and one job per query, and ``fleetlake.streaming``
the streamed landing of arriving dump files.
"""
