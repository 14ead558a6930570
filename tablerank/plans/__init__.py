"""Composite jobs: extraction, transformation, reports and exports."""
