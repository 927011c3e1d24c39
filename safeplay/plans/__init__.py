"""The register's jobs as DataFrame plans."""
