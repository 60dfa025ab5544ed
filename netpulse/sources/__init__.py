"""Table readers, message sources and publisher, table sinks and JDBC targets."""
