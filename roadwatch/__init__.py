"""roadwatch: highway position-report analytics on Apache Spark.

Vehicle position reports (time, vehicle, speed, expressway, lane, direction,
segment, position) are turned into hourly and windowed traffic reports:
exit-lane counts, speeding vehicles over a stretch of road, per-vehicle
segment speeds and the fastest vehicle of each hour.  Every report is a
DataFrame transformation built from Spark's own functions, so the same code
runs on a laptop and on a cluster, in batch and inside streaming jobs.

Layout:

* ``sources``   - reading report tables and raw landed text, writing sinks
* ``functions`` - column expressions: windows, strict field parsing, formats
* ``operators`` - the reports themselves, DataFrame in, DataFrame out
* ``plans``     - end-to-end jobs: read, compute, write
* ``streaming`` - continuous versions that emit windows as they close
"""

__version__ = "0.1.0"
