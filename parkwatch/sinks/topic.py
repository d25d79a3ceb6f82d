"""Kafka topic sink for the legacy pipeline.

With bootstrap servers the records go to Kafka through Spark's Kafka
connector; without, they are appended to a folder of Kafka-shaped records
(key, value), which the topic source reads the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_topic(records: DataFrame, topic: str, bootstrap_servers: str | None = None,
                  folder: str | None = None) -> None:
    """Write ``key`` (binary, may be NULL) and ``value`` (binary) records to a topic."""
    if bootstrap_servers:
        (records.select("key", "value").write.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).save())
        return
    if folder is None:
        raise ValueError("give bootstrap_servers or a folder")
    records.write.mode("append").parquet(f"{folder.rstrip('/')}/{topic}")
