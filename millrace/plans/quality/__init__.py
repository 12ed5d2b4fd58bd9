"""Plans that enforce data quality rules, and audits for issues that row-level rules cannot detect."""
