"""Sources and sinks: message decoding, Kafka, stored tables, the alert CSV archive."""
