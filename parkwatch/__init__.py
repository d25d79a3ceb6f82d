"""Parking-violation analytics on Spark.

Drone fleets and a historical ticket archive report parking violations into
one message stream.  This package turns that stream and its stored table into
Spark jobs:

* ``sources``   read the stream, the Kafka-shaped legacy topic, ticket CSV
  lines, the stored message table and its text dump;
* ``functions`` column expressions shared by the jobs (strict JSON decoding,
  ticket dates, alert text, storage keys);
* ``operators`` DataFrame -> DataFrame steps (decode, pair, resolve the
  last write per key, change feeds, statistics, dump parsing);
* ``sinks``     writers for the message table, stream folders, alerts and
  report text;
* ``streaming`` the continuous consumers (alerts, storage, upserts, change
  feed, fan-out);
* ``plans``     end-to-end jobs that read a folder of tables and return a
  DataFrame.
"""

__version__ = "0.1.0"
