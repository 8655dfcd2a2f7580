"""Sources and sinks: table scans, topic messages, scrape text, the JSON lake and CSV frontiers."""
