"""DataFrame -> DataFrame building blocks of the fleet reports."""
