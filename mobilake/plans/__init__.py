"""The layer builds and marts, composed from the operators."""
