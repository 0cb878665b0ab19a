"""Report tables for the late-delivery dashboards."""
