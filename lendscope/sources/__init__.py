"""Readers, validators and writers for feeds, stage tables and model artifacts."""
