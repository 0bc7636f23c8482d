"""Jobs that process job posting titles."""

__all__ = []
