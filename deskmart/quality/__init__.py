"""Data-quality checks on the sources, the intermediate models and the marts."""
