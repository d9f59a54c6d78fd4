"""Data I/O: input schemas, CSV exports, versioned directories and scratch space."""
