"""Column expressions for hours, amounts and hot keys, shared by every job."""
