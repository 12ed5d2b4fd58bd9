"""Gold tables that combine the sources for reporting."""
