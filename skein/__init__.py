"""skein: Spark-native batch and streaming jobs over text files, delimited
tables and partitioned message logs.

The package is organised by layer:

* ``skein.functions``  column expressions (split rules, strict integer parsing,
  JSON event days, money formatting) that stay inside Spark's code generation;
* ``skein.sources``    readers and writers (text with byte offsets, delimited
  files, binary key/value files, compacted lzop text, fan-out writes, the
  message log and its offset ledger, day-partitioned message tables);
* ``skein.operators``  DataFrame operators (joins, token-overlap join,
  aggregations, ID assignment, sorting and organisation, Bloom filters,
  message-log analysis);
* ``skein.streaming``  restartable Structured Streaming loads and counts;
* ``skein.plans``      ready-made jobs: each reads named tables from a folder,
  runs one job end to end and returns its result as a DataFrame.
"""

__version__ = "0.1.0"
