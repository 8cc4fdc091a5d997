"""Warehouse layers in processing order: raw, validated, curated, logs, marts, analytics."""
