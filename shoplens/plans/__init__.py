"""The shop's models: staging views, intermediate models, marts and reports."""
