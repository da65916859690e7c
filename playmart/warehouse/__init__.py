"""The star-schema warehouse: table schemas, storage, loaders and views."""
