"""Reading, checking and publishing the CRM tables."""
