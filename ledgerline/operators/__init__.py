"""DataFrame operators: cleaning, column mapping, reports and housekeeping."""
