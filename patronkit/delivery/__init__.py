"""Profile delivery to the CRM: staging, sending, receipt logging and retries."""
