"""Storage for published outputs, stored tables and scratch data."""
