"""Landing-table schemas, readers and writers."""
