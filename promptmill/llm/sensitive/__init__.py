"""Detection and redaction of secrets and personally identifiable information (PII)."""
