"""Keep the CRM table in sync with the shop."""
