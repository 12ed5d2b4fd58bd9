"""CDC jobs that build current-state (SCD1) and history (SCD2) tables from change logs."""
