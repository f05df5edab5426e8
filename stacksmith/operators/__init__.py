"""Generic relational operators over DataFrames."""
