"""Sources and sinks: strict record scans (Parquet, ORC, Avro), CSV exports and
readers, the export-line parser, log sinks, materialised temporary views and
Hadoop file system helpers."""
