"""Sources: declared table schemas, readers and the typed measure scan."""
