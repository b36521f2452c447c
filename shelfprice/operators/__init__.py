"""DataFrame -> DataFrame operators: panels, inflation measures, catalog views, history, run reports and extraction."""
