"""Reading and writing: the three input tables with declared schemas,
replaceable Parquet tables, day-partitioned tables, CSV exports, tables kept
in hash buckets for idempotent upserts, SQL views, and the output folder
under the session's checkpoint directory."""
