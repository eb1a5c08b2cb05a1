"""Sources and sinks: table schemas, landed inputs and the versioned warehouse."""
