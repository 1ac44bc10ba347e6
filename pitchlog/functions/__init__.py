"""Column expressions shared by the jobs: VARIANT checks, qualifiers, text cleaning."""
