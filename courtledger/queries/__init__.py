"""Entry points for all jobs and reports, each taking a Spark session and a data directory.

The directory contains the landed feeds plus ``box_scores.parquet`` and ``shot_charts.parquet``
from earlier loads. It is never modified: jobs that write run against a temporary warehouse and
return their output from there.
"""
