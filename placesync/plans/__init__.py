"""The gazetteer jobs composed from operators: import, sync, cutover, reports."""
