"""examflow: distributed encode -> publish -> ingest -> train -> score -> summarise
for five-class clinical exam records, built on Spark DataFrames, Spark ML and
Structured Streaming.

Layers:
  examflow.spec        the record layout (fields, category codes, defaults)
  examflow.functions   Column -> Column building blocks (cleaning, JSON, scoring)
  examflow.operators   DataFrame -> DataFrame operators (encode, parse, train, metrics)
  examflow.sources     batch and streaming readers (CSV exports, landed folders, topics)
  examflow.sinks       writers (prediction folders, topics, compaction)
  examflow.streaming   long-running streaming jobs (landing, scoring, running counts)
  examflow.plans       named end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
