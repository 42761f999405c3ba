"""DataFrame -> DataFrame operators: trip filters, monthly totals, quality checks, run statistics."""
