"""Loan applications: ingestion, exploratory analysis, features and repayment models."""
