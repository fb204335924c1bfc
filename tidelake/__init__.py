"""tidelake: PySpark jobs for a streaming payments lakehouse.

Message log to raw zone (Avro events, JSON change capture), raw changes to the
refined payment table, refined changes to curated marts, and table upkeep.
See ``tidelake.plans`` for the jobs.
"""

__version__ = "0.1.0"
