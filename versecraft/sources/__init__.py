"""Sources and sinks: declared schemas, CSV corpus files, saved models."""
