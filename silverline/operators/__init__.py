"""Generic DataFrame operators; they know no restaurant or CRM column names."""
