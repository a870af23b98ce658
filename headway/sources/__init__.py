"""Readers and writers for lake layers, topics, feature files, warehouses and temporary storage."""
