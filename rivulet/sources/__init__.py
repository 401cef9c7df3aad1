"""Sources and sinks: register tables, versioned tables, XTF transfers and map labels."""
