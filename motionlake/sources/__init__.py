"""Sources and sinks: landed tables, topic records, upload files, metric stores."""
