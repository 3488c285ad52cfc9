"""Report plans: compositions of the operators into finished queries."""
