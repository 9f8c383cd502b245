"""DataFrame -> DataFrame operators: event filters, session rollups and reports."""
