"""A Spark warehouse for code-hosting events: hourly loads, a star schema and its reports."""
