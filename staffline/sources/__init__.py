"""Readers and writers: landed tables, CSV with descriptors, Avro, snapshots, JDBC."""
