"""Models fitted on the silver tables. Predictive models are evaluated on held-out data."""
