"""ML-derived CRM attributes: segments, risk scores, recommendations and category suggestions."""
