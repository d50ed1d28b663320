"""Jobs composed from the operators: correction, collection, audit, scoring and release."""
