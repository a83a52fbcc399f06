"""Where trips come from: table readers, CSV scans and sinks, yearly layouts."""
