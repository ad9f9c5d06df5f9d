"""Change data sinks: topics, webhooks and the console."""
