"""Predictive models built on loan history. Each is trained only on data before a cutoff date."""
