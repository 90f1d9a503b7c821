"""Writers: files, snapshots, JDBC, keyed stores and topics."""
