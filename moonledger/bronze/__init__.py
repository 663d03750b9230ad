"""Bronze layer: episode files validated against their data contract and normalised into records."""
