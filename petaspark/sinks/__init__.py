"""Writers: dated snapshots, atomic batch publishing to the target table, and JDBC append."""
