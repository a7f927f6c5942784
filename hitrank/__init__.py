"""hitrank: daily traffic reports from web-server access logs, on Spark.

The library reads Common Log Format lines, sets aside malformed records,
filters requests by HTTP status and ranks each day's busiest visitors and
URLs with ties kept.  Every step is a DataFrame-to-DataFrame function built
from Spark's own column expressions, so Catalyst plans, prunes and pushes
down the whole job and it runs unchanged from a laptop to a cluster.

Layout:

* ``hitrank.functions`` -- column expressions: tokenizer, log date, URL,
  reject test, status allow-list.
* ``hitrank.sources`` -- reading raw lines, log files and the landing tables.
* ``hitrank.operators`` -- hits, counts, dense-rank top-N, data-quality and
  landing checks, sketches and robot scoring.
* ``hitrank.sinks`` -- delimited-text writers for records and reports.
* ``hitrank.plans`` -- the report job, settings checks, incremental and
  upsert jobs, and ready-made queries over a folder of tables.
* ``hitrank.streaming`` -- the same reports kept current over arriving files.
"""

__version__ = "0.1.0"
