"""Loan-domain jobs: the six feeds, their cleaning, staging, mart and models."""
