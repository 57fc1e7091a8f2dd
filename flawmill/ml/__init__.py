"""MLlib models for imputing missing advisory data and supporting triage planning."""
