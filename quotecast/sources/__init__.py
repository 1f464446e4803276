"""Sources and sinks: tables, topic transport, payload fetching, CSV."""
