"""Column expressions shared by every job: clock parsing, zone readings and vocabularies."""
