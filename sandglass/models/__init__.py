"""Predictive models trained on the change log."""
