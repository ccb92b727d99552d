"""Sources and sinks: the itinerary export and zones, the message topic, JDBC tables and derived zones."""
