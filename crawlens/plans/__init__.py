"""Jobs composed from the operators, and query functions over a data folder."""
