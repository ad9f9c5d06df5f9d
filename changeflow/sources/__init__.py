"""Change data sources and decoders for each record format."""
