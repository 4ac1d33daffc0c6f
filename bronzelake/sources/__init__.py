"""Sources: the landed feed, XML envelopes, bronze snapshots, tab-separated dictionaries and HTTP fetch."""
