"""Build one CRM profile per account or guest from customer and order rows."""
