"""The business's 23 cleaning rules and the silver tables that they produce."""
