"""Analyses of raw events that need exact timestamps or payloads, which the star schema omits."""
