"""DataFrame -> DataFrame jobs: extraction, conforming, audits and analytics."""
