"""Racing business logic as DataFrame transformations. Storage paths are handled by the jobs."""
