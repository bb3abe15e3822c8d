"""Input tables, upload listings and the category rule file."""
