"""End-to-end jobs over the source tables (see :mod:`heatwise.plans.jobs`)."""
