"""Graph operators that take DataFrames or a prepared ``Graph`` and return DataFrames."""
