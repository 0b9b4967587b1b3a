"""Output sinks: file-based tables, a relational database and a webhook."""
