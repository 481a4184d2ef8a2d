"""Pipelines that orchestrate multiple reports."""
