"""Jobs and ready-to-run reports that chain the operators over source tables."""
