"""Reading landed advisories and writing reports."""
