"""Detect and redact personal data (PII), including obfuscated forms. The entry point is `personal_data`."""
